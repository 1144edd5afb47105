"""Jobs that write tables: statistics appends, snapshots and the two streams.

Each run writes under a fresh folder inside the shared checkpoint folder
(see :mod:`verdure.sources.scratch`) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.schemas import STATS_COLUMNS
from verdure.sources import sinks, tables
from verdure.sources.scratch import run_folder
from verdure.streaming.scenes import run_scene_metadata_stream
from verdure.streaming.zonal import run_incremental_zonal_stats


def append_stats(spark: SparkSession, root: str) -> DataFrame:
    """Load the statistics snapshot into an empty table twice; the second load adds nothing."""
    target = f"{run_folder(spark, 'append_stats')}/park_ndvi_stats"
    rows = tables.stats_snapshot(spark, root, STATS_COLUMNS)
    sinks.append_stats(spark, rows, target)
    sinks.append_stats(spark, rows, target)
    table = sinks.read_stats_table(spark, target)
    return table.select("source_raster", *[c for c in table.columns if c != "source_raster"])


def export_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the statistics and area snapshots and return the statistics as written."""
    out = run_folder(spark, "export_snapshot")
    paths = sinks.export_snapshot(
        spark, tables.stats_snapshot(spark, root, STATS_COLUMNS), tables.read_table(spark, root, "boundaries"), out
    )
    return spark.read.parquet(paths["stats"])


def scene_metadata_stream(spark: SparkSession, root: str) -> DataFrame:
    """Scene scores of every archive metadata file, loaded by a restartable stream."""
    run = run_folder(spark, "scene_scores")
    return run_scene_metadata_stream(spark, tables.table_path(root, "scene_files"), f"{run}/table", f"{run}/checkpoint")


def incremental_zonal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics loaded by a restartable stream over arriving band rasters."""
    run = run_folder(spark, "zonal_stream")
    return run_incremental_zonal_stats(spark, root, f"{run}/table", f"{run}/checkpoint")
