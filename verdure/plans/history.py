"""Jobs on long-term change of areas and of their ground."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.llm.tables import saved
from verdure.operators import history as hs
from verdure.plans.spatial import zone_spans
from verdure.plans.warehouse import mart_ndvi_monthly
from verdure.sources import tables
from verdure.sources.scratch import materialize, run_folder


def baseline_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each area's NDVI jumps at the change of satellite processing."""
    return hs.baseline_shift(mart_ndvi_monthly(spark, root))


def growing_season(spark: SparkSession, root: str) -> DataFrame:
    """Green-up, peak and fading of each area in every year."""
    return hs.growing_season(tables.stats_snapshot(spark, root, ["park_code", "date", "mean_ndvi"]))


def _ground(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both bands of all scenes by the ground they show, and the areas' pixels on it."""
    scenes = saved(hs.scene_bands(tables.band_headers(spark, root)))  # as long as these rows are few, Spark broadcasts them and joins blocks in place
    return hs.ground_bands(scenes, tables.band_blocks(spark, root, keep_copies=True)), materialize(zone_spans(spark, root))


def declining_ground(spark: SparkSession, root: str) -> DataFrame:
    """How much of each area's ground is losing vegetation."""
    return hs.declining_ground(*_ground(spark, root))


def monthly_composite(spark: SparkSession, root: str) -> DataFrame:
    """Monthly NDVI of every area from all scenes of the month together."""
    return hs.monthly_composite(*_ground(spark, root), hs.scene_extents(tables.band_headers(spark, root)))


def harmonize_bands(spark: SparkSession, headers: DataFrame, delivered: DataFrame, out: str | None = None) -> DataFrame:
    """Write delivered blocks without the offset of newer processing to ``out``, by default a new folder.

    Older and newer NDVI can then be compared. Returns each scene's mean NDVI before and after.
    """
    folder = out or run_folder(spark, "harmonized")
    hs.shift_samples(headers, delivered).write.parquet(folder)
    return hs.compare_ndvi(headers, delivered, spark.read.parquet(folder))
