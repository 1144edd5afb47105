"""Readers for the input tables.

Every input is one Parquet table per name inside a folder. The readers select
only the columns a job needs so that the scan reads nothing else, and remove
the exact copies some tables are delivered with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def boundaries(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Area features, one row per object_id.

    Rows sharing an object_id are identical copies, so keeping one per id is
    the same as a distinct over all columns, at the cost of hashing one key.
    """
    df = read_table(spark, root, "boundaries", columns)
    return df.dropDuplicates(["object_id"])


def stats_snapshot(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The statistics snapshot as delivered, repeated rows kept."""
    return read_table(spark, root, "stats_snapshot", columns)


def tile_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_index", ["tile", "epsg", "footprint"])


def scene_files(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Archive metadata files; a path delivered twice is an identical copy."""
    df = read_table(spark, root, "scene_files", columns)
    return df.dropDuplicates(["path"]) if columns is None or "path" in columns else df


def band_headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "band_headers")


def band_blocks(spark: SparkSession, root: str, keep_copies: bool = False) -> DataFrame:
    """Pixel blocks; a block delivered twice is an identical copy.

    Copies are removed with a distinct over whole rows, which equals one row
    per (path, bx, by) and runs as a hash aggregate (keeping the first
    ``cells`` per key would sort every block). Jobs whose aggregates ignore
    repeats, like the mosaic's first-valid sample and the per-block band
    sets, pass ``keep_copies`` and skip that shuffle.
    """
    df = read_table(spark, root, "band_blocks", ["path", "bx", "by", "cells"])
    return df if keep_copies else df.distinct()


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_requests")
