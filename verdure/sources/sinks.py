"""Writers: the statistics table, Parquet snapshots and a JDBC staging reader.

The statistics table is append-only Parquet keyed by ``source_raster``.
Parquet has no unique constraint, so every append anti-joins its batch
against the rows already there; one writer at a time keeps that exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from verdure.schemas import STATS_COLUMNS, STATS_SCHEMA
from verdure.sources.scratch import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stats_table(spark: SparkSession, target: str) -> DataFrame:
    """The statistics table at ``target``; empty when nothing was written yet."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], STATS_SCHEMA)
    try:
        return spark.read.schema(STATS_SCHEMA).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], STATS_SCHEMA)


def append_stats(spark: SparkSession, rows: DataFrame, target: str) -> int:
    """Append statistics rows whose ``source_raster`` is not in the table yet.

    Several rows with one name in the batch keep exactly one of them, whole.
    The new rows are computed (against the table as it is) before anything
    is written, so the write never reads the files it adds. Returns the
    number of rows appended.
    """
    batch = rows.select(*STATS_COLUMNS).dropDuplicates(["source_raster"])
    existing = read_stats_table(spark, target).select("source_raster")
    fresh = materialize(batch.join(existing, "source_raster", "left_anti").select(*STATS_COLUMNS))
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(target)
    return n


def export_snapshot(spark: SparkSession, stats: DataFrame, areas: DataFrame, out: str) -> dict[str, str]:
    """Replace the statistics and area snapshots under ``out`` whole."""
    paths = {"stats": f"{out.rstrip('/')}/park_ndvi_stats", "areas": f"{out.rstrip('/')}/parks"}
    stats.select(*STATS_COLUMNS).write.mode("overwrite").parquet(paths["stats"])
    areas.write.mode("overwrite").parquet(paths["areas"])
    return paths


def stage_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    partitions: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Staged areas and statistics read from a relational database.

    The statistics table is read in ``partitions`` parallel ranges of its
    year column, so no single connection carries the whole table.
    """
    props = dict(properties or {})
    parks = spark.read.jdbc(url, "parks_validated", properties=props).select(
        "park_code", F.col("park_name").alias("unit_name")
    )
    bounds = spark.read.jdbc(
        url, "(SELECT MIN(year) AS lo, MAX(year) AS hi FROM park_ndvi_stats) AS b", properties=props
    ).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    stats = spark.read.jdbc(
        url, "park_ndvi_stats", column="year", lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=partitions, properties=props,
    ).select("park_code", "date", "mean_ndvi", "std_ndvi", "source_raster")
    return parks, stats
