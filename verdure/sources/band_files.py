"""Band rasters delivered as GeoTIFF files, read into headers and pixel blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import geotiff
from verdure.operators.publish import file_system
from verdure.sources.scratch import materialize, run_folder

SIDE = 64
_GRID = "epsg int, x0 double, y0 double, res double, width int, height int, nodata double"
_LAYOUT = "band_count int, order string, bits int, deflate boolean, differenced boolean, part_width int, part_height int, offsets array<long>, sizes array<long>"
_HEADERS = f"uri string, path string, {_GRID}, {_LAYOUT}, reason string"
_ARROW = {"int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


def _batch(rows: list[dict], fields: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, _ARROW[kind]) for name, kind in (f.split() for f in fields.split(", "))]))


@contextmanager
def _ranges(uri: str) -> Iterator[Callable[[int, int], bytes]]:
    """A function that reads a part of a file."""
    system, path = file_system(uri)
    with system.open_input_file(path) as file:
        yield lambda offset, size: file.read_at(size, offset)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for uri in batch["path"].to_pylist():
            row = {"uri": uri, "path": uri.rsplit("/", 1)[-1]}
            try:
                with _ranges(uri) as read:
                    row |= geotiff.describe(read)
            except (ValueError, OSError) as error:
                row["reason"] = str(error)
            rows.append(row)
        yield _batch(rows, _HEADERS)


_CELLS = "path string, bx int, by int, cells array<int>, reason string"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raster in batch.to_pylist():
            first, last, width = raster["first"], min(raster["first"] + raster["rows"], raster["height"]), raster["width"]
            try:
                with _ranges(raster["uri"]) as read:
                    samples = geotiff.read_rows(raster, read, first, last)
            except Exception as error:  # whatever a damaged part makes the decoder raise
                yield _batch([{"path": raster["path"], "reason": f"damaged samples: {error}"}], _CELLS)
                continue
            for y in range(0, last - first, SIDE):
                rows = []
                for x in range(0, width, SIDE):
                    given = samples[y : y + SIDE, x : x + SIDE]
                    cells = np.full((SIDE, SIDE), None, object)
                    cells[: given.shape[0], : given.shape[1]] = given
                    rows.append({"path": raster["path"], "bx": x // SIDE, "by": (first + y) // SIDE, "cells": cells.ravel().tolist()})
                yield _batch(rows, _CELLS)


def load_band_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every block of every readable ``.tif`` file in ``folder``, with its raster's header.

    Files are listed without their content, and tasks fetch only the parts that describe a
    raster. Its rows are then dealt out in bands as high as the parts the file consists of,
    so a large file spreads over many tasks and each part is read about once. ``cells`` has
    64 x 64 samples row by row, NULL beyond the raster's edges. Files that can't be read are
    left out whole and written to ``unreadable`` under ``out`` (``path, reason``), by default
    in a new folder. Files without any content aren't listed at all.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.tif").option("recursiveFileLookup", "true").load(folder).select("path")
    headers = materialize(listing.repartition("path").mapInArrow(_describe, _HEADERS))
    good = headers.where("reason IS NULL")
    rows = F.ceil(F.col("part_height") / SIDE).cast("int") * SIDE
    bands = good.withColumn("rows", rows).withColumn("first", F.explode(F.sequence(F.lit(0), F.col("height") - 1, F.col("rows"))))
    read = materialize(bands.repartition("path", "first").mapInArrow(_read, _CELLS))
    damaged = read.where("reason IS NOT NULL").groupBy("path").agg(F.min("reason").alias("reason"))
    unreadable = headers.where("reason IS NOT NULL").select("path", "reason").unionByName(damaged)
    unreadable.write.mode("append").parquet(f"{out or run_folder(spark, 'band_files')}/unreadable")
    whole = read.drop("reason").join(damaged, "path", "left_anti")
    return whole.join(good, "path").select("path", *[f.split()[0] for f in _GRID.split(", ")], "bx", "by", "cells")
