"""Boundary jobs over a folder holding ``boundaries``, ``tile_index``,
``ingest_requests`` and ``stats_snapshot``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import projection as pj
from verdure.operators import zones as zn
from verdure.sources import tables
from verdure.sources.scratch import run_folder


def read_zones(spark: SparkSession, root: str) -> DataFrame:
    return zn.read_zones(tables.read_table(spark, root, "boundaries"))


def read_tile_index(spark: SparkSession, root: str) -> DataFrame:
    return zn.read_tile_index(tables.tile_index(spark, root))


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return zn.repair_zones(read_zones(spark, root))


def check_zone_validity(spark: SparkSession, root: str) -> DataFrame:
    return zn.check_zone_validity(_repaired(spark, root))


def repair_zones(spark: SparkSession, root: str) -> DataFrame:
    return _repaired(spark, root).select("object_id", "was_valid", "repair_success", "repaired_area", "repaired_geom")


def duplicate_zones(spark: SparkSession, root: str) -> DataFrame:
    return zn.duplicate_zones(_repaired(spark, root))


def _qa(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    repaired = _repaired(spark, root)
    failures = zn.zone_qa_failures(repaired, zn.duplicate_zones(repaired))
    return repaired, failures, zn.validated_zones(repaired, failures)


def zone_qa_failures(spark: SparkSession, root: str) -> DataFrame:
    return _qa(spark, root)[1]


def passing_zones(spark: SparkSession, root: str) -> DataFrame:
    """Validated areas: repaired shapes of areas that pass every QA check."""
    return _qa(spark, root)[2]


def prepare_zones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four boundary QA tables under ``out``, by default a new folder; return the validated areas."""
    paths = publish_zone_qa(spark, root, out or run_folder(spark, "zones"))
    return spark.read.parquet(paths["validated"])


def zone_qa_metrics(spark: SparkSession, root: str) -> DataFrame:
    repaired, failures, validated = _qa(spark, root)
    return zn.zone_qa_metrics(tables.read_table(spark, root, "boundaries", ["object_id"]), repaired, validated, failures)


def publish_zone_qa(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Run boundary QA from scratch and write its four tables under ``out``.

    ``repaired`` keeps the original shape beside the repaired one, with
    ``was_valid`` and ``repair_success``; ``failures`` has one row per reason;
    ``validated`` is the area table the ingest reads; ``metrics`` has the four
    counts. Each table is replaced whole.
    """
    repaired, failures, validated = _qa(spark, root)
    metrics = zn.zone_qa_metrics(tables.read_table(spark, root, "boundaries", ["object_id"]), repaired, validated, failures)
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("repaired", "failures", "validated", "metrics")}
    repaired.select(
        "object_id", F.col("unit_code").alias("park_code"), F.col("unit_name").alias("park_name"),
        F.col("unit_type").alias("park_type"), F.col("geom").alias("original_geom"), "was_valid",
        "repaired_geom", "repair_success",
    ).write.mode("overwrite").parquet(paths["repaired"])
    failures.write.mode("overwrite").parquet(paths["failures"])
    validated.write.mode("overwrite").parquet(paths["validated"])
    metrics.write.mode("overwrite").parquet(paths["metrics"])
    return paths


def reproject_zones(spark: SparkSession, root: str) -> DataFrame:
    """Areas projected to the UTM zone of their bounding-box centre."""
    zones = read_zones(spark, root).where(F.col("geom").isNotNull())
    lon_c = (F.col("bbox.xmin") + F.col("bbox.xmax")) / 2.0
    lat_c = (F.col("bbox.ymin") + F.col("bbox.ymax")) / 2.0
    with_epsg = zones.select("object_id", "geom", pj.utm_epsg(lon_c, lat_c).alias("epsg"))
    return with_epsg.select("object_id", "epsg", pj.project_geom(F.col("geom"), F.col("epsg")).alias("geom"))


def search_zones(spark: SparkSession, root: str, text: str = "la") -> DataFrame:
    return zn.search_zones(tables.boundaries(spark, root, ["object_id", "unit_code", "unit_name"]), text)


def resolve_zones(spark: SparkSession, root: str) -> DataFrame:
    return zn.resolve_zones(tables.ingest_requests(spark, root), passing_zones(spark, root))


def work_grid(spark: SparkSession, root: str) -> DataFrame:
    return zn.work_grid(resolve_zones(spark, root), tables.ingest_requests(spark, root))


def pending_work(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    return zn.pending_work(
        work_grid(spark, root),
        passing_zones(spark, root),
        tables.stats_snapshot(spark, root, ["park_code", "year", "month"]),
        overwrite,
    )


SEARCH_ZONES_SQL = """
SELECT DISTINCT object_id, unit_code, unit_name FROM boundaries
WHERE strpos(lower(coalesce(unit_name, '')), 'la') > 0
"""
