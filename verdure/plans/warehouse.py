"""Warehouse jobs over a folder holding ``boundaries`` and ``stats_snapshot``.

Each ``*_SQL`` constant states, in plain SQL over the input tables, what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import warehouse as wh
from verdure.sources import tables


def _facts(spark: SparkSession, root: str) -> DataFrame:
    stats = tables.stats_snapshot(spark, root, ["park_code", "date", "mean_ndvi", "std_ndvi", "source_raster"])
    return wh.fact_ndvi(wh.stage_facts(stats))


def _dim_park(spark: SparkSession, root: str) -> DataFrame:
    return wh.dim_park(wh.stage_parks(tables.boundaries(spark, root, ["object_id", "unit_code", "unit_name"])))


def dim_park(spark: SparkSession, root: str) -> DataFrame:
    return _dim_park(spark, root)


def fact_ndvi(spark: SparkSession, root: str) -> DataFrame:
    return _facts(spark, root)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return wh.dim_date(wh.stage_facts(tables.stats_snapshot(spark, root, ["park_code", "date", "mean_ndvi", "std_ndvi", "source_raster"])))


def mart_ndvi_monthly(spark: SparkSession, root: str) -> DataFrame:
    return wh.mart_ndvi_monthly(_facts(spark, root))


def mart_ndvi_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return wh.mart_ndvi_seasonality(_facts(spark, root))


def observation_index(spark: SparkSession, root: str) -> DataFrame:
    return wh.observation_index(_facts(spark, root))


def mart_ndvi_trend(spark: SparkSession, root: str) -> DataFrame:
    return wh.mart_ndvi_trend(_facts(spark, root))


def mart_ndvi_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return wh.mart_ndvi_anomalies(_facts(spark, root))


def mart_declining_parks(spark: SparkSession, root: str) -> DataFrame:
    return wh.mart_declining_parks(_facts(spark, root))


def check_fact_grain(spark: SparkSession, root: str) -> DataFrame:
    return wh.check_fact_grain(_facts(spark, root))


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return wh.check_null_keys(_facts(spark, root))


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    return wh.check_orphans(_facts(spark, root), _dim_park(spark, root))


class WarehouseCheckError(RuntimeError):
    """Raised after a build whose checks found failures; carries the counts."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(f"warehouse checks failed: {failures}")
        self.failures = failures


def write_warehouse(
    spark: SparkSession,
    stg_parks: DataFrame,
    stg_ndvi: DataFrame,
    database: str = "ndvi",
    location: str | None = None,
) -> dict[str, str]:
    """Replace the staging, dimension, fact and mart tables of ``database``.

    Tables are Parquet; with ``location`` they live in ``location/<name>``,
    otherwise in the session's warehouse folder. Marts are written as tables
    rather than views, so that reports read them without recomputing the
    series. Returns the table names written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    written: dict[str, str] = {}

    def replace(df: DataFrame, name: str) -> DataFrame:
        full = f"{database}.{name}"
        writer = df.write.mode("overwrite").format("parquet")
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name}")
        writer.saveAsTable(full)
        written[name] = full
        return spark.table(full)

    replace(stg_parks, "stg_parks")
    staged = replace(stg_ndvi, "stg_ndvi")
    dim = replace(wh.dim_park(spark.table(f"{database}.stg_parks")), "dim_park")
    replace(wh.dim_date(staged), "dim_date")
    fact = replace(wh.fact_ndvi(staged), "fact_ndvi")
    replace(wh.mart_ndvi_monthly(fact), "mart_ndvi_monthly")
    replace(wh.mart_ndvi_seasonality(fact), "mart_ndvi_seasonality")
    replace(wh.mart_ndvi_trend(fact), "mart_ndvi_trend")
    replace(wh.mart_ndvi_anomalies(fact), "mart_ndvi_anomalies")
    replace(wh.mart_declining_parks(fact), "mart_declining_parks")
    replace(wh.warehouse_checks(fact, dim), "warehouse_checks")
    return written


def build_warehouse(
    spark: SparkSession,
    root: str,
    database: str = "ndvi",
    location: str | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Stage boundaries and statistics, replace every table, then run the checks.

    The tables are all written before the checks are judged, so a failing
    build still leaves a complete warehouse to inspect. With
    ``raise_on_failure`` a :class:`WarehouseCheckError` is raised when any
    check counts a failure; otherwise the check table is returned either way.
    """
    parks = wh.stage_parks(tables.boundaries(spark, root, ["object_id", "unit_code", "unit_name"]))
    stats = wh.stage_facts(tables.stats_snapshot(spark, root))
    write_warehouse(spark, parks, stats, database, location)
    checks = spark.table(f"{database}.warehouse_checks")
    if raise_on_failure:
        failures = {r["check_name"]: r["failures"] for r in checks.collect() if r["failures"] > 0}
        if failures:
            raise WarehouseCheckError(failures)
    return checks


def warehouse_check_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and return the check counts instead of raising."""
    return build_warehouse(spark, root, raise_on_failure=False)


# Plain-SQL statements of what the jobs above return, over the input tables.
DIM_PARK_SQL = """
SELECT unit_code AS park_code, unit_name FROM (SELECT DISTINCT * FROM boundaries)
"""

FACT_NDVI_SQL = """
SELECT park_code, date AS date_key, mean_ndvi, std_ndvi, source_raster FROM stats_snapshot
"""

DIM_DATE_SQL = """
SELECT DISTINCT date AS date_key, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
FROM stats_snapshot WHERE date IS NOT NULL
"""

MART_NDVI_MONTHLY_SQL = """
SELECT park_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(mean_ndvi) AS avg_ndvi
FROM stats_snapshot GROUP BY 1, 2, 3
"""

MART_NDVI_SEASONALITY_SQL = """
SELECT park_code, CAST(month(date) AS INTEGER) AS month, avg(mean_ndvi) AS seasonal_avg_ndvi
FROM stats_snapshot GROUP BY 1, 2
"""

_ORDERED_FACTS_SQL = """
SELECT park_code, date AS date_key, mean_ndvi,
       CAST(row_number() OVER (PARTITION BY park_code ORDER BY date,
            mean_ndvi ASC NULLS LAST, std_ndvi ASC NULLS LAST, source_raster ASC NULLS LAST) AS INTEGER) AS month_index
FROM stats_snapshot
"""

OBSERVATION_INDEX_SQL = _ORDERED_FACTS_SQL

MART_NDVI_TREND_SQL = """
SELECT park_code, date AS date_key, mean_ndvi,
       avg(mean_ndvi) OVER (PARTITION BY park_code ORDER BY date,
            mean_ndvi ASC NULLS LAST, std_ndvi ASC NULLS LAST, source_raster ASC NULLS LAST
            ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_6mo_avg
FROM stats_snapshot
"""

MART_NDVI_ANOMALIES_SQL = """
SELECT park_code, date AS date_key, mean_ndvi,
       (mean_ndvi - avg(mean_ndvi) OVER w) / NULLIF(stddev_samp(mean_ndvi) OVER w, 0) AS z_score
FROM stats_snapshot
WINDOW w AS (PARTITION BY park_code, month(date))
"""

MART_DECLINING_PARKS_SQL = f"""
WITH idx AS ({_ORDERED_FACTS_SQL}),
s AS (SELECT park_code, regr_slope(mean_ndvi, month_index) AS slope FROM idx GROUP BY park_code)
SELECT park_code, CASE WHEN isnan(slope) THEN NULL ELSE slope END AS ndvi_slope,
       CASE WHEN slope < -0.001 AND NOT isnan(slope) THEN 'declining'
            WHEN slope > 0.001 AND NOT isnan(slope) THEN 'improving'
            ELSE 'stable' END AS trend_label
FROM s
"""

CHECK_FACT_GRAIN_SQL = """
SELECT park_code, date AS date_key, count(*) AS n FROM stats_snapshot GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_NULL_KEYS_SQL = """
SELECT count(*) FILTER (WHERE park_code IS NULL OR date IS NULL) AS null_keys FROM stats_snapshot
"""

CHECK_ORPHANS_SQL = """
SELECT count(*) AS orphan_rows FROM stats_snapshot s
WHERE s.park_code IS NULL
   OR NOT EXISTS (SELECT 1 FROM boundaries b WHERE b.unit_code = s.park_code)
"""

BUILD_WAREHOUSE_SQL = """
SELECT 'fact_grain' AS check_name,
       (SELECT count(*) FROM (SELECT 1 FROM stats_snapshot GROUP BY park_code, date HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'null_keys', (SELECT count(*) FROM stats_snapshot WHERE park_code IS NULL OR date IS NULL)
UNION ALL
SELECT 'orphan_rows', (SELECT count(*) FROM stats_snapshot s WHERE s.park_code IS NULL
       OR NOT EXISTS (SELECT 1 FROM boundaries b WHERE b.unit_code = s.park_code))
"""
