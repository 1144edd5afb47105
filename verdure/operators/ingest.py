"""From chosen scenes to zonal statistics: mosaic, NDVI, clip, statistics, QA.

Many areas choose the same scene (a busy tile under many small areas), and
the mosaic depends only on the input files, so mosaics are built once per
*scene set*, the chosen tile list and day. Areas reach their scene set's blocks
only through their own rows of pixels.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.operators.clips import KEYS, flat_pixels, keyed, pixel_lines, raster_windows, squares
from verdure.operators.mosaics import BLOCK_KEY, SIDE, mosaic_blocks, mosaic_pixels
from verdure.operators.rasters import MAX_NODATA_PCT, NDVI_LIMIT
from verdure.schemas import BANDS, NIR, RED

# Pixels below this NDVI are sensor artefacts and stay out of the statistics.
STATS_FLOOR = -0.4
OVERVIEW_LEVELS = (2, 4, 8, 16)
# Pixels a side of the squares that overviews are averaged in.
SQUARE = 512


def scene_key(tiles: Column, date: Column) -> Column:
    """Text key of a scene set: its day and its sorted tile list."""
    return F.concat_ws("|", date.cast("string"), F.array_join(F.array_sort(tiles), ","))


def mosaic_inputs(selected: DataFrame, headers: DataFrame, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """The band rasters of each chosen cover on its chosen day, one row per
    (area, month, band, input); a band without inputs keeps one row with NULL path.

    ``headers`` are parsed band headers (tile, date, band columns).
    """
    per_band = selected.select(
        "object_id", "year", "month", "date", "tiles", F.explode(F.array(*[F.lit(b) for b in bands])).alias("band")
    )
    per_tile = per_band.select("*", F.explode("tiles").alias("tile"))
    hdr = headers.select("tile", "date", "band", "path", "epsg", "res", "band_count", "dtype", "nodata")
    joined = per_tile.join(hdr, ["tile", "date", "band"], "left")
    return joined.withColumn("scene_key", scene_key(F.col("tiles"), F.col("date")))


def check_mosaic_inputs(inputs: DataFrame) -> DataFrame:
    """Input count per area, month and band; ``no_inputs`` or ``mismatch`` with the first by path."""
    grouped = inputs.groupBy("object_id", "year", "month", "band").agg(
        F.count("path").alias("n_inputs"),
        F.array_sort(F.collect_list(F.when(F.col("path").isNotNull(), F.struct("path", "epsg", "res", "band_count", "dtype")))).alias("__in"),
    )
    first = F.col("__in")[0]
    differs = F.exists(
        "__in",
        lambda x: ~(
            x["epsg"].eqNullSafe(first["epsg"]) & x["res"].eqNullSafe(first["res"])
            & x["band_count"].eqNullSafe(first["band_count"]) & x["dtype"].eqNullSafe(first["dtype"])
        ),
    )
    error = F.when(F.col("n_inputs") == 0, F.lit("no_inputs")).when(differs, F.lit("mismatch"))
    return grouped.select("object_id", "year", "month", "band", F.col("n_inputs").cast("int").alias("n_inputs"), error.alias("error"))


def usable_inputs(inputs: DataFrame, checks: DataFrame) -> DataFrame:
    """Inputs of the area-month-bands whose check passed."""
    ok = checks.where(F.col("error").isNull()).select("object_id", "year", "month", "band")
    return inputs.join(ok, ["object_id", "year", "month", "band"], "left_semi").where(F.col("path").isNotNull())


def complete_months(inputs: DataFrame) -> DataFrame:
    """Area-months whose cover has both bands of every tile, so that their mosaic has no missing part."""
    missing = inputs.groupBy("object_id", "year", "month").agg(F.count_if(F.col("path").isNull()).alias("__missing"))
    return missing.where("__missing = 0").select("object_id", "year", "month")


def scene_mosaics(inputs: DataFrame, headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Both band mosaics of every scene set (see :func:`mosaic_blocks`), one row per pixel of any input."""
    return mosaic_pixels(mosaic_blocks(inputs, headers, blocks))


def mosaic_bands(blocks: DataFrame, inputs: DataFrame) -> DataFrame:
    """Per area, month and band: the mosaic pixels of its scene set.

    Whole blocks meet the area-months that chose them, and become pixels last.
    """
    owners = inputs.select("object_id", "year", "month", "band", "scene_key").distinct()
    bands = [blocks.select("scene_key", "bx", "by", F.lit(b).alias("band"), F.col(v).alias("values"), F.col(i).alias("inside")) for b, v, i in ((RED, "red", "in_red"), (NIR, "nir", "in_nir"))]
    # A few blocks may grow to very many pixels, so they are spread over all tasks first.
    tasks = 4 * blocks.sparkSession.sparkContext.defaultParallelism
    merged = bands[0].unionByName(bands[1]).repartition(tasks, "scene_key", "band", "bx", "by")
    pixels = merged.join(owners, ["scene_key", "band"]).select("object_id", "year", "month", "band", "bx", "by", "inside", F.posexplode("values").alias("at", "value"))
    gx, gy = F.col("bx") * SIDE + F.col("at") % SIDE, F.col("by") * SIDE + F.floor(F.col("at") / SIDE)
    return pixels.where(F.col("inside")[F.col("at")]).select("object_id", "year", "month", "band", gx.alias("gx"), gy.alias("gy"), "value")


def clip_months(selected: DataFrame, checks: DataFrame, inputs: DataFrame) -> DataFrame:
    """Scene set and grid of each area-month whose two band checks passed."""
    keys = ["object_id", "year", "month"]
    ok = checks.where(F.col("error").isNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == len(BANDS))
    grid = inputs.where(F.col("path").isNotNull()).groupBy(*keys).agg(
        F.first("scene_key").alias("scene_key"), F.first("epsg").alias("epsg"), F.first("res").alias("res")
    )
    return selected.select(*keys, "date").join(ok.select(*keys), keys).join(grid, keys)


def area_blocks(spans: DataFrame) -> DataFrame:
    """The rows of pixels of each area in every block of the grid, as ``rows`` of (gy, first, last)."""
    cut = spans.withColumn("bx", F.explode(F.sequence(F.floor(F.col("c0") / SIDE), F.floor(F.col("c1") / SIDE))))
    part = F.struct("gy", F.greatest("c0", F.col("bx") * SIDE).alias("first"), F.least("c1", F.col("bx") * SIDE + SIDE - 1).alias("last"))
    return cut.groupBy("object_id", "epsg", "res", "bx", F.floor(F.col("gy") / SIDE).alias("by")).agg(F.collect_list(part).alias("rows"))


def clip_to_zones(months: DataFrame, areas: DataFrame, blocks: DataFrame) -> DataFrame:
    """NDVI of each area-month's mosaic under the area, one row per grid block.

    ``areas`` are :func:`area_blocks`; only mosaic blocks under an area are read. ``spans``
    holds rows of pixels: ``gy``, the first ``gx`` and the values, NaN outside the mosaic.
    """
    under = areas.join(months, ["object_id", "epsg", "res"]).join(blocks.select(*BLOCK_KEY, "ndvi"), BLOCK_KEY)

    def values(row: Column) -> Column:
        start = (row["gy"] - F.col("by") * SIDE) * SIDE + row["first"] - F.col("bx") * SIDE
        return F.struct(row["gy"].alias("gy"), row["first"].alias("gx"), F.slice("ndvi", (start + 1).cast("int"), (row["last"] - row["first"] + 1).cast("int")).alias("ndvi"))

    return under.select("object_id", "year", "month", "date", F.transform("rows", values).alias("spans"))


def clipped_pixels(clips: DataFrame) -> DataFrame:
    """Clipped NDVI as one row per pixel of the area that lies in the mosaic."""
    rows = clips.select("object_id", "year", "month", "date", F.explode("spans").alias("s"))
    cells = rows.select("object_id", "year", "month", "date", "s.gx", "s.gy", F.posexplode("s.ndvi").alias("at", "ndvi"))
    return cells.where("ndvi IS NULL OR NOT isnan(ndvi)").select("object_id", "year", "month", "date", (F.col("gx") + F.col("at")).alias("gx"), "gy", "ndvi")


def statistics_pixels(clipped: DataFrame, floor: float = STATS_FLOOR) -> DataFrame:
    """Valid pixels for statistics: NDVI present and, widened to double, at least ``floor``."""
    v = F.col("ndvi").cast("double")
    return clipped.where(F.col("ndvi").isNotNull() & (v >= F.lit(float(floor)))).withColumn("v", v)


def _total(values: Column | str, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + of(x))


def merged_statistics(parts: DataFrame, *more: Column) -> DataFrame:
    """Mean, population std, min, max and count per area and month, from those of its parts.

    A part has its count ``n``, ``mean``, summed squared deviations ``off``, ``low`` and ``high``.
    """
    merged = parts.groupBy(*KEYS).agg(
        *more, F.collect_list(F.struct("n", "mean", "off")).alias("b"), F.min("low").alias("min_ndvi"), F.max("high").alias("max_ndvi"), F.sum("n").alias("valid_pixels")
    )
    merged = merged.withColumn("mean_ndvi", _total("b", lambda x: x["n"] * x["mean"]) / F.col("valid_pixels"))
    spread = _total("b", lambda x: x["off"] + x["n"] * F.pow(x["mean"] - F.col("mean_ndvi"), 2))
    return merged.withColumn("std_ndvi", F.sqrt(spread / F.col("valid_pixels"))).drop("b")


def zonal_stats(clips: DataFrame, zones: DataFrame, floor: float = STATS_FLOOR) -> DataFrame:
    """Mean, population std, min, max and count of valid NDVI per area and month.

    Each block of ``clips`` is reduced to its count, mean, squared deviations and extremes,
    and these few figures are merged per area, so no pixel becomes a row.
    """
    keys = ["object_id", "year", "month"]
    wide = F.transform(F.flatten(F.transform("spans", lambda s: s["ndvi"])), lambda v: v.cast("double"))
    valid = clips.select(*keys, "date", F.filter(wide, lambda v: (v >= F.lit(float(floor))) & ~F.isnan(v)).alias("v")).where(F.size("v") > 0)
    means = valid.withColumns({"n": F.size("v").cast("long"), "mean": _total("v", lambda x: x) / F.size("v")})
    off = _total("v", lambda x: F.pow(x - F.col("mean"), 2))
    stats = merged_statistics(means.select(*keys, "date", "n", "mean", off.alias("off"), F.array_min("v").alias("low"), F.array_max("v").alias("high")), F.first("date").alias("date"))
    named = stats.join(zones.select("object_id", "park_code", "park_name"), "object_id")
    return named.select(
        "object_id", "park_code", "park_name", "date", "year", "month", "mean_ndvi", "std_ndvi", "min_ndvi", "max_ndvi", "valid_pixels"
    )


def raster_name(park_name: Column, object_id: Column, date: Column) -> Column:
    """``{name_snake}_{id}_{y}_{m}_{d}_NDVI.tif`` with unpadded month and day.

    The id keeps areas of one name apart; an area without a name is called ``area``.
    """
    snake = F.regexp_replace(F.lower(F.trim(F.coalesce(park_name, F.lit("area")))), r"\s+", "_")
    return F.format_string("%s_%d_%d_%d_%d_NDVI.tif", snake, object_id, F.year(date), F.month(date), F.dayofmonth(date))


def statistics_rows(stats: DataFrame) -> DataFrame:
    """Zonal statistics in the eleven-column layout of the statistics table."""
    return stats.select(
        "park_name", "park_code", "date", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "mean_ndvi", "std_ndvi", "min_ndvi", "max_ndvi", F.col("valid_pixels").cast("long").alias("valid_pixels"),
        raster_name(F.col("park_name"), F.col("object_id"), F.col("date")).alias("source_raster"),
    )


def build_overviews(clipped: DataFrame, levels: tuple[int, ...] = OVERVIEW_LEVELS) -> DataFrame:
    """Averaged pyramid levels of each clipped raster, anchored at its top-left pixel.

    ``clipped`` has blocks with ``spans`` or a row for each pixel. Each square of pixels that
    all levels divide is averaged as a whole.
    """
    step = math.lcm(*levels)
    side = step * max(1, SQUARE // step)

    def average(key: tuple, pixels: pa.Table) -> pa.Table:
        _, i, j, v = flat_pixels(pixels, "i", "j")
        valid, found = ~np.isnan(v), []
        for level in levels:
            n = side // level
            cell = (j // level) * n + i // level
            count = np.bincount(cell[valid], minlength=n * n)
            total = np.bincount(cell[valid], v[valid].astype(np.float64), n * n)
            at = np.flatnonzero(np.bincount(cell, minlength=n * n))
            value = pa.array(total[at] / np.maximum(count[at], 1), mask=count[at] == 0)
            found.append(keyed(key, {
                "level": pa.array(np.full(len(at), level, np.int32)), "ox": pa.array(key[3].as_py() * n + at % n, pa.int64()),
                "oy": pa.array(key[4].as_py() * n + at // n, pa.int64()), "value": value,
            }))
        return pa.concat_tables(found)

    lines = pixel_lines(clipped)
    cut = squares(lines, raster_windows(lines), side)
    return cut.groupBy(*KEYS, "tx", "ty").applyInArrow(average, "object_id long, year int, month int, level int, ox long, oy long, value double")


def area_sizes(inputs: DataFrame, spans: DataFrame) -> DataFrame:
    """Pixels of each area and of its bounding rectangle on the grid of its month's mosaic.

    All of the area counts, whether the mosaic covers it or not.
    """
    grids = inputs.where(F.col("path").isNotNull()).groupBy("object_id", "year", "month").agg(
        F.first("epsg").alias("epsg"), F.first("res").alias("res")
    )
    sizes = spans.groupBy("object_id", "epsg", "res").agg(
        F.sum(F.col("c1") - F.col("c0") + 1).alias("area_pixels"),
        ((F.max("c1") - F.min("c0") + 1) * (F.max("gy") - F.min("gy") + 1)).alias("window_pixels"),
    )
    return grids.join(sizes, ["object_id", "epsg", "res"]).select("object_id", "year", "month", "area_pixels", "window_pixels")


def clip_qa(clipped: DataFrame, sizes: DataFrame) -> DataFrame:
    """Summary and gate of each clipped raster.

    ``nodata_pct_inside`` is the share of the whole area (see
    :func:`area_sizes`) without NDVI, ``nodata_pct_total`` that of its bounding
    rectangle. The gate uses the share inside the area.
    """
    v = F.col("ndvi").cast("double")
    s = clipped.groupBy("object_id", "year", "month").agg(
        F.min(v).alias("min_ndvi"), F.max(v).alias("max_ndvi"), F.avg(v).alias("mean_ndvi"),
        F.count(v).alias("valid_pixels"),
    ).join(sizes, ["object_id", "year", "month"])
    inside = 100.0 * (F.col("area_pixels") - F.col("valid_pixels")) / F.col("area_pixels")
    total = 100.0 * (F.col("window_pixels") - F.col("valid_pixels")) / F.col("window_pixels")
    passed = ~(
        (F.col("valid_pixels") == 0) | (F.col("min_ndvi") < -NDVI_LIMIT) | (F.col("max_ndvi") > NDVI_LIMIT) | (inside > MAX_NODATA_PCT)
    )
    return s.select(
        "object_id", "year", "month", "min_ndvi", "max_ndvi", "mean_ndvi",
        total.alias("nodata_pct_total"), inside.alias("nodata_pct_inside"), "valid_pixels", passed.alias("passed"),
    )


def scene_ndvi_qa(summaries: DataFrame) -> DataFrame:
    """The NDVI gate over each scene set's whole mosaic, before clipping, from its band summaries."""
    s = summaries.where("band = 'NDVI'")
    pct = 100.0 * (F.col("n_pixels") - F.col("n_valid")) / F.col("n_pixels")
    passed = ~((F.col("n_valid") == 0) | (F.col("min_value") < -NDVI_LIMIT) | (F.col("max_value") > NDVI_LIMIT) | (pct > MAX_NODATA_PCT))
    return s.select("scene_key", pct.alias("nodata_pct"), passed.alias("passed"))
