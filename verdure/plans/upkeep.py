"""Jobs that compare the statistics table with what the archive offers today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.operators import upkeep as up
from verdure.plans.ingest import chosen_scenes, selection
from verdure.plans.rasters import raster_inventory
from verdure.plans.warehouse import dim_park
from verdure.schemas import STATS_COLUMNS
from verdure.sources import tables
from verdure.sources.scratch import materialize, run_folder


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Area-months that could be computed but aren't recorded, with the band files still to fetch."""
    s = selection(spark, root)
    return up.backfill_plan(chosen_scenes(s), s.zones, tables.stats_snapshot(spark, root), raster_inventory(spark, root))


def outdated_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Recorded area-months whose best scene has changed since, as after late deliveries."""
    s = selection(spark, root)
    return up.outdated_statistics(chosen_scenes(s), s.zones, tables.stats_snapshot(spark, root), s.day_scores)


def clean_statistics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The statistics snapshot with one row per known area and day.

    Written to ``clean`` under ``out``, by default a new folder; all other rows go to
    ``set_aside`` with their reason.
    """
    out = out or run_folder(spark, "clean_statistics")
    judged = materialize(up.judge_statistics(tables.stats_snapshot(spark, root, STATS_COLUMNS), dim_park(spark, root)))
    judged.where("reason IS NOT NULL").write.parquet(f"{out}/set_aside")
    judged.where("reason IS NULL").drop("reason").write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")
