"""Long-term change: growing seasons, the processing change of 2022, and trends of single pixels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.operators.clips import keyed
from verdure.operators.ingest import STATS_FLOOR, area_blocks, merged_statistics
from verdure.operators.mosaics import SIDE, grid_blocks
from verdure.operators.rasters import grid_origin, ndvi_pixels, parsed_headers, scene_band_pairs
from verdure.operators.warehouse import TREND_TOLERANCE
from verdure.schemas import NIR, RED

# The first year with the newer satellite processing.
NEW_PROCESSING = 2022
# The newer processing adds an offset to every sample of scenes from this day on.
OFFSET_FROM, BAND_OFFSET = dt.date(2022, 1, 25), 1000
_PIXEL, _BLOCK = ["epsg", "res", "gx", "gy"], ["epsg", "res", "bx", "by"]
_TRENDS = ["n_pixels", "declining", "stable", "improving", "single_year"]
_FIGURES = ["object_id", "month", "n", "mean", "off", "low", "high"]
# Areas whose pixels are looked up at a time.
_SLICE = 64


def baseline_shift(monthly: DataFrame) -> DataFrame:
    """How far monthly NDVI lies higher since ``NEW_PROCESSING``, per area code.

    Only calendar months with years on both sides count, each the same, which keeps the
    seasons out.
    """
    before = F.avg(F.when(F.col("year") < NEW_PROCESSING, F.col("avg_ndvi")))
    after = F.avg(F.when(F.col("year") >= NEW_PROCESSING, F.col("avg_ndvi")))
    months = monthly.where("avg_ndvi IS NOT NULL").groupBy("park_code", "month").agg((after - before).alias("change"))
    return months.groupBy("park_code").agg(F.count("change").cast("int").alias("n_months"), F.avg("change").alias("shift"))


def growing_season(stats: DataFrame) -> DataFrame:
    """When each area greens up, peaks and fades in every year.

    Green-up and fading are where the line between two observations crosses the middle
    between the year's least and greatest value, on the way to and from its first peak.
    A year's series has at most one value a day.
    """
    daily = stats.where("park_code IS NOT NULL AND mean_ndvi IS NOT NULL").groupBy("park_code", "date").agg(F.max("mean_ndvi").alias("v"))
    series = daily.groupBy("park_code", F.year("date").alias("year")).agg(
        F.array_sort(F.collect_list(F.struct("date", F.dayofyear("date").alias("day"), "v"))).alias("s"), F.min("v").alias("low"), F.max("v").alias("high")
    )
    half = (F.col("low") + F.col("high")) / 2
    at = F.array_position(F.transform("s", lambda x: x["v"]), F.col("high")).cast("int")
    series = series.withColumns({"half": half, "peak": at})
    places = F.sequence(F.lit(1), F.size("s"))
    below = lambda i: F.element_at("s", i)["v"] < F.col("half")
    rise = F.array_max(F.filter(places, lambda i: (i < F.col("peak")) & below(i)))
    fall = F.array_min(F.filter(places, lambda i: (i > F.col("peak")) & below(i)))
    series = series.withColumns({"rise": rise, "fall": fall - 1})

    def crossing(place: str) -> Column:
        one, two = F.element_at("s", F.col(place)), F.element_at("s", F.col(place) + 1)
        return F.when(F.col(place).isNotNull(), one["day"] + (F.col("half") - one["v"]) / (two["v"] - one["v"]) * (two["day"] - one["day"]))

    found = series.withColumns({"start_day": crossing("rise"), "end_day": crossing("fall")})
    return found.select(
        "park_code", "year", F.size("s").cast("long").alias("n_dates"), F.element_at("s", F.col("peak"))["date"].alias("peak_date"),
        "start_day", "end_day", (F.col("end_day") - F.col("start_day")).alias("length_days"),
    )


def ground_pixels(ndvi: DataFrame, headers: DataFrame) -> DataFrame:
    """NDVI blocks keyed by the ground they show, whichever tile they come from, with their values in ``v``."""
    grids = scene_band_pairs(headers).select("tile", "date", F.col("r_epsg").alias("epsg"), F.col("r_res").alias("res"))
    return ndvi.join(grids, ["tile", "date"]).select(*_PIXEL, "date", "width", "height", "size", F.col("ndvi").alias("v"))


def scene_bands(headers: DataFrame) -> DataFrame:
    """Both rasters of each scene with two aligned bands: a small row with the place and date of each."""
    # Missing samples are marked by value only where both bands declare one.
    declared = F.col("r_nodata").isNotNull() & F.col("n_nodata").isNotNull()
    pairs = scene_band_pairs(headers).where("aligned").withColumns({"scene": F.concat_ws(" ", "r_path", "n_path"), "declared": declared})

    def band(name: str, prefix: str) -> DataFrame:
        own = pairs.withColumnsRenamed({f"{prefix}_{c}": c for c in ("path", "epsg", "res", "x0", "y0", "width", "height", "block_size", "nodata")})
        columns = ["path", "scene", "date", "epsg", "res", "gx0", "gy0", F.col("width").alias("w"), F.col("height").alias("h"), F.col("block_size").alias("size")]
        return grid_origin(own).select(*columns, F.lit(name).alias("band"), F.when(F.col("declared"), F.col("nodata")).alias("empty"))

    return band(RED, "r").unionByName(band(NIR, "n")).distinct()


def ground_bands(scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Delivered blocks of ``scenes`` (:func:`scene_bands`) keyed by the ground they show, with their samples in ``v``.

    NDVI is only computed where the scenes of a grid block meet, so a block is shuffled once.
    """
    col, row = F.col("bx") * F.col("size"), F.col("by") * F.col("size")
    return blocks.join(scenes, "path").select(
        "epsg", "res", (F.col("gx0") + col).alias("gx"), (F.col("gy0") + row).alias("gy"), "date",
        F.least("size", F.col("w") - col).alias("width"), F.least("size", F.col("h") - row).alias("height"), "size",
        "scene", "band", "empty", F.col("cells").alias("v"),
    )


def scene_extents(headers: DataFrame) -> DataFrame:
    """The rectangle of pixels that each scene with two aligned bands shows, and its date."""
    scenes = scene_band_pairs(headers).where("aligned").withColumnsRenamed({f"r_{c}": c for c in ("epsg", "res", "x0", "y0", "width", "height")})
    return grid_origin(scenes).select("epsg", "res", F.col("gx0").alias("gx"), F.col("gy0").alias("gy"), "width", "height", "date")


def _patches(ground: DataFrame) -> DataFrame:
    """``ground`` as blocks of pixels, which a row for each pixel makes of one pixel each."""
    if "size" in ground.columns:
        return ground
    one = F.lit(1)
    return ground.select(*_PIXEL, "date", one.alias("width"), one.alias("height"), one.alias("size"), F.array("v").alias("v"))


def _areas(area_pixels: DataFrame) -> DataFrame:
    """The areas' rows of pixels in every grid block, from rows (``gy``, ``c0`` to ``c1``) or single pixels."""
    return area_blocks(area_pixels if "c0" in area_pixels.columns else area_pixels.withColumns({"c0": F.col("gx"), "c1": F.col("gx")}))


def _views(parts: pa.Table, bx: int, by: int, when: str) -> Iterator[tuple[int, tuple[slice, slice], np.ndarray]]:
    """NDVI of every view of a grid block: its ``when``, its window in the block and its values."""
    at, *fields = (parts[c].to_pylist() for c in (when, "gx", "gy", "width", "height", "size"))

    def part(i: int) -> tuple[tuple[slice, slice], np.ndarray]:
        gx, gy, width, height, size = (f[i] for f in fields)
        x, y = gx - bx * SIDE, gy - by * SIDE
        given = parts["v"][i].values.to_numpy(zero_copy_only=False).astype(float).reshape(size, size)
        given = given[max(-y, 0) : min(height, SIDE - y), max(-x, 0) : min(width, SIDE - x)]
        return np.s_[max(y, 0) : min(y + height, SIDE), max(x, 0) : min(x + width, SIDE)], given

    if "band" not in parts.column_names:
        yield from ((at[i], *part(i)) for i in range(len(parts)))
        return
    scene, band, empty = (parts[c].to_pylist() for c in ("scene", "band", "empty"))
    for _, members in groupby(sorted(range(len(parts)), key=scene.__getitem__), scene.__getitem__):
        samples = {name: np.full((SIDE, SIDE), np.nan) for name in (RED, NIR)}
        for i in members:
            if parts["v"][i].is_valid:
                window, v = part(i)
                samples[band[i]][window] = v if empty[i] is None else np.where(v == empty[i], np.nan, v)
        red, nir = (samples[name].astype(np.float32) for name in (RED, NIR))
        with np.errstate(invalid="ignore", divide="ignore"):
            ndvi = np.where(nir + red == 0, np.nan, (nir - red).astype(float) / (nir + red)).astype(np.float32)
        yield at[i], np.s_[:, :], ndvi.astype(float)


def _greenest(parts: pa.Table, bx: int, by: int, when: str) -> dict[int, np.ndarray]:
    """The greatest value of each pixel of a grid block for every ``when``, NaN for none.

    Values below the floor of the statistics don't count.
    """
    best: dict[int, np.ndarray] = {}
    for at, window, given in _views(parts, bx, by, when):
        into = best.setdefault(at, np.full((SIDE, SIDE), np.nan))[window]
        np.fmax(into, np.where(given >= STATS_FLOOR, given, np.nan), out=into)
    return best


def _rows(areas: pa.Table, bx: int, by: int) -> tuple[np.ndarray, ...]:
    """Of each row of pixels: the number of its area in ``areas``, its line in the block, and its first and last column."""
    lists = areas["rows"].combine_chunks()
    owner, flat = np.repeat(np.arange(len(areas)), lists.value_lengths().to_numpy()), lists.flatten()
    gy, first, last = (flat.field(c).to_numpy() for c in ("gy", "first", "last"))
    return owner, gy - by * SIDE, first - bx * SIDE, last - bx * SIDE


def _counts(marked: np.ndarray, rows: tuple[np.ndarray, ...], n: int) -> np.ndarray:
    """How many marked pixels each of ``n`` areas has."""
    owner, line, first, last = rows
    before = np.pad(np.cumsum(marked, axis=1), ((0, 0), (1, 0)))
    return np.bincount(owner, before[line, last + 1] - before[line, first], n).astype(np.int64)


def declining_ground(ground: DataFrame, area_pixels: DataFrame) -> DataFrame:
    """How many pixels of each area lose or gain vegetation, by the trend of their yearly peaks.

    ``ground`` holds a row for each pixel, blocks of NDVI (:func:`ground_pixels`) or blocks of
    both bands (:func:`ground_bands`), ``area_pixels`` single pixels or rows of them. All scenes of a year are merged per grid block, and these few peaks give each pixel's
    least-squares slope per observation.
    """
    patches = _patches(ground)
    kind = "double" if patches.schema["v"].dataType.elementType.simpleString() == "double" else "float"

    def peaks(key: tuple, parts: pa.Table) -> pa.Table:
        (best,) = _greenest(parts, key[2].as_py(), key[3].as_py(), "year").values()
        v = pa.array(best.ravel(), pa.float64(), from_pandas=False).cast(pa.float32() if kind == "float" else pa.float64())
        return keyed(key, {"v": pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)}, [*_BLOCK, "year"])

    def count(key: tuple, areas: pa.Table, years: pa.Table) -> pa.Table:
        if not len(areas) or not len(years):
            return keyed(key[:2], {c: pa.array([], pa.int64()) for c in ("object_id", *_TRENDS)}, ["epsg", "res"])
        years = years.sort_by("year")
        v = years["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(years), SIDE, SIDE)
        held = ~np.isnan(v)
        n = held.sum(axis=0)
        weighted = np.where(held, v * (np.cumsum(held, axis=0) - 1 - (n - 1) / 2), 0.0).sum(axis=0)
        slope = np.where(n > 1, weighted * 12 / np.maximum(n * (n * n - 1), 1), 0.0)
        down, up = slope < -TREND_TOLERANCE, slope > TREND_TOLERANCE
        rows = _rows(areas, key[2].as_py(), key[3].as_py())
        found = [_counts(marked, rows, len(areas)) for marked in (n > 0, down, (n > 0) & ~down & ~up, up, n == 1)]
        return keyed(key[:2], {"object_id": areas["object_id"].combine_chunks()} | dict(zip(_TRENDS, map(pa.array, found))), ["epsg", "res"])

    dated = grid_blocks(patches.withColumn("year", F.year("date")).drop("date"))
    yearly = dated.groupBy(*_BLOCK, "year").applyInArrow(peaks, f"epsg int, res double, bx long, by long, year int, v array<{kind}>")
    parts = _areas(area_pixels).groupBy(*_BLOCK).cogroup(yearly.groupBy(*_BLOCK)).applyInArrow(
        count, "epsg int, res double, object_id long, " + ", ".join(f"{c} long" for c in _TRENDS)
    )
    counts = parts.groupBy("object_id", "epsg", "res").agg(*[F.sum(c).alias(c) for c in _TRENDS]).where("n_pixels > 0")
    return counts.withColumn("declining_pct", 100 * F.col("declining") / F.col("n_pixels"))


def _shown_pixels(areas: DataFrame, extents: DataFrame) -> DataFrame:
    """``n_pixels`` of each area that any scene shows, with or without a value."""

    def count(key: tuple, areas: pa.Table, shown: pa.Table) -> pa.Table:
        bx, by = key[2].as_py(), key[3].as_py()
        seen = np.zeros((SIDE, SIDE), bool)
        for gx, gy, width, height in zip(*(shown[c].to_pylist() for c in ("gx", "gy", "width", "height"))):
            x, y = gx - bx * SIDE, gy - by * SIDE
            seen[max(y, 0) : max(y + height, 0), max(x, 0) : max(x + width, 0)] = True
        n = _counts(seen, _rows(areas, bx, by), len(areas)) if len(areas) else np.zeros(0, np.int64)
        return pa.table({"object_id": areas["object_id"], "n": n})

    shown = grid_blocks(extents.select(*_PIXEL, "width", "height").distinct())
    found = areas.groupBy(*_BLOCK).cogroup(shown.groupBy(*_BLOCK)).applyInArrow(count, "object_id long, n long")
    return found.groupBy("object_id").agg(F.sum("n").alias("n_pixels"))


def monthly_composite(ground: DataFrame, area_pixels: DataFrame, extents: DataFrame | None = None) -> DataFrame:
    """NDVI statistics of each area and month from the greenest view of every pixel.

    All scenes of the month count together, so no single day has to cover the area.
    ``ground`` and ``area_pixels`` are those of :func:`declining_ground`. ``extents`` are the
    rectangles that the scenes show, by default those of ``ground``.

    The scenes of a year meet the areas once per grid block, where every area's pixels are
    reduced to a few figures a month.
    """
    patches, areas = _patches(ground), _areas(area_pixels)
    extents = patches if extents is None else extents

    def reduce(key: tuple, areas: pa.Table, parts: pa.Table) -> pa.Table:
        bx, by, found = key[2].as_py(), key[3].as_py(), []
        months = _greenest(parts, bx, by, "month") if len(areas) else {}
        for at in range(0, len(areas), _SLICE):
            some = areas.slice(at, _SLICE)
            owner, line, first, last = _rows(some, bx, by)
            size = last - first + 1
            pixel = np.repeat(line * SIDE + first - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner = np.repeat(owner, size)
            for month, best in months.items():
                v = best.ravel()[pixel]
                held = ~np.isnan(v)
                v, of = v[held], owner[held]
                start = np.flatnonzero(np.diff(of, prepend=-1))
                if len(start):
                    n = np.diff(start, append=len(of))
                    mean = np.add.reduceat(v, start) / n
                    off = np.add.reduceat((v - np.repeat(mean, n)) ** 2, start)
                    ids = some["object_id"].to_numpy()[of[start]]
                    found.append(pa.table([ids, np.full(len(n), month, np.int32), n, mean, off, np.minimum.reduceat(v, start), np.maximum.reduceat(v, start)], _FIGURES))
        if not found:
            found = [pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), *[pa.float64()] * 4)], _FIGURES)]
        return keyed(key[4:], {c: x.combine_chunks() for c, x in zip(_FIGURES, pa.concat_tables(found).columns)}, ["year"])

    years = grid_blocks(extents.select(*_PIXEL, "width", "height", F.year("date").alias("year")).distinct()).select(*_BLOCK, "year").distinct()
    dated = grid_blocks(patches.withColumns({"year": F.year("date"), "month": F.month("date")}).drop("date"))
    by_year = areas.join(years, _BLOCK).groupBy(*_BLOCK, "year").cogroup(dated.groupBy(*_BLOCK, "year"))
    parts = by_year.applyInArrow(reduce, "year int, object_id long, month int, n long, mean double, off double, low double, high double")
    stats = merged_statistics(parts).join(_shown_pixels(areas, extents), "object_id")
    return stats.select("object_id", "year", "month", "n_pixels", "valid_pixels", "mean_ndvi", "std_ndvi", "min_ndvi", "max_ndvi")


def shift_samples(headers: DataFrame, blocks: DataFrame, by: int = -BAND_OFFSET) -> DataFrame:
    """``blocks`` with ``by`` added to the samples of scenes since ``OFFSET_FROM``.

    By default this removes the offset of the newer processing. Missing samples (NULL, 0 or the
    raster's declared nodata value) and older scenes stay as they are.
    """
    newer = parsed_headers(headers).where(F.col("date") >= F.lit(OFFSET_FROM)).select("path", "nodata", F.lit(True).alias("newer"))
    missing = lambda v: v.isNull() | (v == 0) | F.col("nodata").eqNullSafe(v.cast("double"))
    shifted = F.transform("cells", lambda v: F.when(missing(v), v).otherwise(v + by))
    return blocks.join(newer, "path", "left").select("path", "bx", "by", F.when(F.col("newer"), shifted).otherwise(F.col("cells")).alias("cells"))


def compare_ndvi(headers: DataFrame, delivered: DataFrame, corrected: DataFrame) -> DataFrame:
    """Mean NDVI of every scene before and after its bands were corrected."""

    def means(blocks: DataFrame, name: str) -> DataFrame:
        return ndvi_pixels(headers, blocks).groupBy("tile", "date").agg(F.avg(F.col("ndvi").cast("double")).alias(name))

    return means(delivered, "delivered_ndvi").join(means(corrected, "corrected_ndvi"), ["tile", "date"])
