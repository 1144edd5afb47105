"""Mosaics of a scene set's rasters, merged and stored block by block.

All rasters of one CRS and pixel size share a grid of blocks with ``SIDE`` pixels a side.
Every delivered block goes to the one to four grid blocks that it meets, and each grid
block is merged as a whole, so the shuffle moves arrays of samples and no task holds more
than the rasters' parts in one block. Pixels become rows only where a job returns them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.tables import saved
from verdure.operators.rasters import grid_origin
from verdure.schemas import BANDS, NIR, RED

SIDE = 256
BLOCK_KEY = ["scene_key", "epsg", "res", "bx", "by"]
MERGED = (
    "scene_key string, epsg int, res double, bx long, by long, red array<int>, nir array<int>, in_red array<boolean>, in_nir array<boolean>, ndvi array<float>, "
    "same boolean, figures array<struct<band:string,pixels:bigint,valid:bigint,total:double,low:double,high:double>>"
)
_FIGURES = pa.list_(pa.struct({"band": pa.string(), "pixels": pa.int64(), "valid": pa.int64(), "total": pa.float64(), "low": pa.float64(), "high": pa.float64()}))


def grid_blocks(rows: DataFrame) -> DataFrame:
    """Each row once for every grid block that its rectangle (``gx``, ``gy``, ``width``, ``height``) meets."""
    span = lambda start, size: F.explode(F.sequence(F.floor(F.col(start) / SIDE), F.floor((F.col(start) + F.col(size) - 1) / SIDE)))
    rows = rows.where("width > 0 AND height > 0")
    return rows.withColumn("bx", span("gx", "width")).withColumn("by", span("gy", "height"))


def _list(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.ListArray.from_arrays([0, values.size], pa.array(values.ravel(), mask=None if missing is None else missing.ravel()))


def _figures(band: str, values: np.ndarray, inside: np.ndarray) -> dict:
    """How many pixels a band has in a block, and the count, sum and extremes of its valid values."""
    valid = values[~np.isnan(values)].astype(float)
    low, high = (valid.min(), valid.max()) if valid.size else (None, None)
    return {"band": band, "pixels": inside.sum(), "valid": valid.size, "total": valid.sum(), "low": low, "high": high}


def _merge(key: tuple, parts: pa.Table) -> pa.Table:
    """One grid block: per band the first valid sample by rank, where the band has pixels at all, and NDVI.

    The figures of each band are taken here, so that a raster's summary needs no pixels.
    """
    scene, epsg, res, bx, by = (k.as_py() for k in key)
    value = {band: np.full((SIDE, SIDE), np.nan) for band in BANDS}
    inside = {band: np.zeros((SIDE, SIDE), bool) for band in BANDS}
    order = np.argsort(parts["rank"].to_numpy(), kind="stable")
    fields = {c: parts[c].to_pylist() for c in ("band", "gx", "gy", "width", "height", "size", "empty")}
    for i in order:
        band, gx, gy, width, height, size, empty = (fields[c][i] for c in fields)
        x, y = gx - bx * SIDE, gy - by * SIDE
        window = np.s_[max(y, 0) : min(y + height, SIDE), max(x, 0) : min(x + width, SIDE)]
        cells = parts["cells"][int(i)].values
        if cells is None:
            inside[band][window] = True
            continue
        given = cells.to_numpy(zero_copy_only=False).astype(float).reshape(size, size)
        given = given[max(-y, 0) : min(height, SIDE - y), max(-x, 0) : min(width, SIDE - x)]
        free = np.isnan(value[band][window]) & (given != empty)
        value[band][window][free] = given[free]
    red, nir = value[RED].astype(np.float32), value[NIR].astype(np.float32)
    with np.errstate(invalid="ignore", divide="ignore"):
        ndvi = np.where(nir + red == 0, np.nan, (nir - red).astype(float) / (nir + red)).astype(np.float32)
    missing = np.isnan(ndvi)
    # Outside the mosaic NDVI is NaN, inside it NULL where it has no value.
    within = inside[RED] | inside[NIR]
    bands = [_list(np.nan_to_num(value[b]).astype(np.int32), np.isnan(value[b])) for b in BANDS]
    figures = [_figures(RED, value[RED], inside[RED]), _figures(NIR, value[NIR], inside[NIR]), _figures("NDVI", ndvi, inside[RED])]
    columns = [[scene], pa.array([epsg], pa.int32()), [res], [bx], [by], *bands, *[_list(inside[b]) for b in BANDS], _list(ndvi, missing & within)]
    columns += [[np.array_equal(inside[RED], inside[NIR])], pa.array([figures], _FIGURES)]
    return pa.table(columns, [f.split()[0] for f in MERGED.split(", ")])


def mosaic_blocks(inputs: DataFrame, headers: DataFrame, blocks: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Both band mosaics of every scene set and their NDVI, one row per grid block.

    ``inputs`` names each scene set's rasters (``scene_key, band, path, nodata``). A sample
    is valid when it is not NULL and differs from its raster's declared nodata, or from 0
    when none is declared; per band the valid sample of the first raster by path wins.
    ``red`` and ``nir`` are NULL elsewhere, and ``in_red`` and ``in_nir`` tell where a raster
    of the band has pixels. ``figures`` sum up each band's values in the block, and ``same``
    tells whether both bands cover the same pixels. ``wanted`` limits the work to some grid blocks
    (``scene_key, bx, by``); others are dropped before their samples are shuffled. A block
    that was delivered twice counts once.

    Both the rasters' places and ``wanted`` are saved first. Spark then knows their size, and
    as long as it is small, joins blocks where they are read and shuffles them only to merge.
    """
    sets = inputs.select("scene_key", "band", "path", "nodata").distinct()
    # The rasters of a scene set and band, numbered by path: a handful of rows each.
    order = Window.partitionBy("scene_key", "band").orderBy("path")
    sets = sets.select("scene_key", "band", "path", F.coalesce("nodata", F.lit(0.0)).alias("empty"), F.dense_rank().over(order).alias("rank"))
    rasters = saved(grid_origin(headers).select("path", "epsg", "res", "width", "height", "block_size", "gx0", "gy0").join(sets, "path"))
    key = ["scene_key", "epsg", "res", "band", "rank", "empty"]
    extents = rasters.select(*key, F.col("gx0").alias("gx"), F.col("gy0").alias("gy"), "width", "height", F.col("block_size").alias("size"))
    col, row = F.col("bx") * F.col("block_size"), F.col("by") * F.col("block_size")
    delivered = blocks.join(rasters, "path").select(
        *key, (F.col("gx0") + col).alias("gx"), (F.col("gy0") + row).alias("gy"),
        F.least("block_size", F.col("width") - col).alias("width"), F.least("block_size", F.col("height") - row).alias("height"),
        F.col("block_size").alias("size"), "cells",
    )
    parts = grid_blocks(extents.unionByName(delivered, allowMissingColumns=True))
    if wanted is not None:
        parts = parts.join(saved(wanted.select("scene_key", "bx", "by").distinct()), ["scene_key", "bx", "by"], "left_semi")
    return parts.groupBy(*BLOCK_KEY).applyInArrow(_merge, MERGED)


def _pixels(values: dict[str, Column]) -> Column:
    """A row for each pixel of a block, with its place on the grid."""
    zipped = F.arrays_zip(*[v.alias(name) for name, v in values.items()])

    def placed(cell: Column, at: Column) -> Column:
        gx, gy = F.col("bx") * SIDE + F.pmod(at, F.lit(SIDE)), F.col("by") * SIDE + F.floor(at / SIDE)
        return F.struct(gx.cast("long").alias("gx"), gy.cast("long").alias("gy"), *[cell[name].alias(name) for name in values])

    return F.explode(F.transform(zipped, placed))


def mosaic_pixels(blocks: DataFrame) -> DataFrame:
    """Mosaic blocks as one row per pixel of any input raster."""
    columns = {"red": F.col("red"), "nir": F.col("nir"), "has_red": F.col("in_red"), "has_nir": F.col("in_nir"), "ndvi": F.col("ndvi")}
    return blocks.select("scene_key", "epsg", "res", _pixels(columns).alias("p")).select("scene_key", "epsg", "res", "p.*").where("has_red OR has_nir")


def band_summaries(blocks: DataFrame) -> DataFrame:
    """Pixels, valid pixels and their least, greatest and mean value, per scene set and band.

    They are merged from the ``figures`` of each block; no pixel is read. NDVI has a summary
    only where both bands cover the same pixels.
    """
    none = F.lit(None).cast("double")
    rows = blocks.select("scene_key", "same", F.explode("figures").alias("s"))
    found = rows.groupBy("scene_key", "s.band").agg(
        F.sum("s.pixels").alias("n_pixels"), F.sum("s.valid").alias("n_valid"), F.min("s.low").alias("min_value"), F.max("s.high").alias("max_value"),
        F.when(F.sum("s.valid") > 0, F.sum("s.total") / F.sum("s.valid")).otherwise(none).alias("mean_value"), F.bool_and("same").alias("same"),
    )
    return found.where("n_pixels > 0 AND (band != 'NDVI' OR same)").drop("same")
