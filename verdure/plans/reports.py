"""Report jobs over a folder holding ``boundaries`` and ``stats_snapshot``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.operators import reports as rp
from verdure.operators import warehouse as wh
from verdure.plans.warehouse import _dim_park, _facts


def _dates(spark: SparkSession, root: str) -> DataFrame:
    return wh.dim_date(_facts(spark, root).withColumnRenamed("date_key", "date"))


def anomaly_points(spark: SparkSession, root: str, threshold: float = rp.ANOMALY_THRESHOLD, park: str | None = None) -> DataFrame:
    return rp.anomaly_points(wh.mart_ndvi_anomalies(_facts(spark, root)), threshold, park)


def anomaly_counts(spark: SparkSession, root: str, threshold: float = rp.STRONG_ANOMALY_THRESHOLD) -> DataFrame:
    return rp.anomaly_counts(wh.mart_ndvi_anomalies(_facts(spark, root)), threshold)


def zone_scorecard(spark: SparkSession, root: str) -> DataFrame:
    fact = _facts(spark, root)
    return rp.zone_scorecard(
        wh.mart_ndvi_monthly(fact),
        wh.mart_declining_parks(fact),
        rp.anomaly_counts(wh.mart_ndvi_anomalies(fact)),
        _dim_park(spark, root),
    )


def yearly_means(spark: SparkSession, root: str) -> DataFrame:
    return rp.yearly_means(wh.mart_ndvi_monthly(_facts(spark, root)), _dim_park(spark, root))


def ndvi_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rp.ndvi_distribution(wh.mart_ndvi_monthly(_facts(spark, root)))


def anomaly_report(spark: SparkSession, root: str, threshold: float = rp.ANOMALY_THRESHOLD) -> DataFrame:
    fact = _facts(spark, root)
    return rp.anomaly_report(wh.mart_ndvi_anomalies(fact), _dim_park(spark, root), _dates(spark, root), threshold)


def anomaly_summary(spark: SparkSession, root: str, park: str | None = None) -> DataFrame:
    return rp.anomaly_summary(anomaly_report(spark, root), park)


def label_mart(spark: SparkSession, root: str) -> DataFrame:
    return rp.label_mart(wh.mart_ndvi_monthly(_facts(spark, root)), _dim_park(spark, root))


def available_rasters(spark: SparkSession, root: str) -> DataFrame:
    return rp.available_rasters(_facts(spark, root), _dim_park(spark, root), _dates(spark, root))


def observation_stats(spark: SparkSession, root: str) -> DataFrame:
    fact = _facts(spark, root)
    return rp.observation_stats(fact, wh.mart_ndvi_anomalies(fact))


def browse_index(spark: SparkSession, root: str) -> DataFrame:
    return rp.browse_index(available_rasters(spark, root))


# Plain-SQL statements of what the jobs above return, over the input tables.
_ANOMALIES_SQL = """
SELECT park_code, date AS date_key, mean_ndvi,
       (mean_ndvi - avg(mean_ndvi) OVER w) / NULLIF(stddev_samp(mean_ndvi) OVER w, 0) AS z_score
FROM stats_snapshot WINDOW w AS (PARTITION BY park_code, month(date))
"""
_DIM_PARK_SQL = "SELECT unit_code AS park_code, unit_name FROM (SELECT DISTINCT * FROM boundaries)"
_MONTHLY_SQL = """
SELECT park_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(mean_ndvi) AS avg_ndvi FROM stats_snapshot GROUP BY 1, 2, 3
"""

ANOMALY_POINTS_SQL = f"""
SELECT park_code, date_key, mean_ndvi, z_score FROM ({_ANOMALIES_SQL}) WHERE abs(z_score) > 1.5
"""

ANOMALY_COUNTS_SQL = f"""
SELECT park_code, count(*) AS anomaly_count FROM ({_ANOMALIES_SQL}) WHERE abs(z_score) > 2 GROUP BY park_code
"""

_SLOPES_SQL = """
SELECT park_code, regr_slope(mean_ndvi, month_index) AS slope FROM (
  SELECT park_code, mean_ndvi, row_number() OVER (PARTITION BY park_code ORDER BY date,
         mean_ndvi ASC NULLS LAST, std_ndvi ASC NULLS LAST, source_raster ASC NULLS LAST) AS month_index
  FROM stats_snapshot) GROUP BY park_code
"""

ZONE_SCORECARD_SQL = f"""
WITH m AS (SELECT park_code, avg(avg_ndvi) AS avg_ndvi FROM ({_MONTHLY_SQL}) GROUP BY park_code),
d AS ({_DIM_PARK_SQL}),
s AS ({_SLOPES_SQL}),
c AS ({ANOMALY_COUNTS_SQL})
SELECT m.park_code, d.unit_name, m.avg_ndvi,
       CASE WHEN s.slope < -0.001 AND NOT isnan(s.slope) THEN 'declining'
            WHEN s.slope > 0.001 AND NOT isnan(s.slope) THEN 'improving' ELSE 'stable' END AS trend_label,
       coalesce(c.anomaly_count, 0) AS anomaly_count
FROM m JOIN d ON m.park_code = d.park_code
LEFT JOIN s ON m.park_code = s.park_code
LEFT JOIN c ON m.park_code = c.park_code
"""

YEARLY_MEANS_SQL = f"""
SELECT m.park_code, d.unit_name, m.year, avg(m.avg_ndvi) AS yearly_avg_ndvi
FROM ({_MONTHLY_SQL}) m JOIN ({_DIM_PARK_SQL}) d ON m.park_code = d.park_code
GROUP BY 1, 2, 3
"""

NDVI_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT park_code, avg_ndvi AS v FROM ({_MONTHLY_SQL}) WHERE park_code IS NOT NULL AND avg_ndvi IS NOT NULL),
q AS (SELECT park_code, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY park_code),
j AS (SELECT v.*, q.q1, q.median, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
      FROM v JOIN q USING (park_code))
SELECT park_code, count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= lo) AS lower_whisker, max(v) FILTER (WHERE v <= hi) AS upper_whisker,
       count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM j GROUP BY park_code
"""

ANOMALY_REPORT_SQL = f"""
SELECT d.unit_name, a.park_code, a.date_key, CAST(year(a.date_key) AS INTEGER) AS year,
       strftime(a.date_key, '%b') AS month_name, a.mean_ndvi, a.z_score,
       CASE WHEN a.z_score > 0 THEN 'Above Average' ELSE 'Below Average' END AS direction
FROM ({ANOMALY_POINTS_SQL}) a JOIN ({_DIM_PARK_SQL}) d ON a.park_code = d.park_code
ORDER BY abs(a.z_score) DESC, a.park_code, a.date_key
"""

ANOMALY_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE direction = 'Above Average') AS above,
       count(*) FILTER (WHERE direction = 'Below Average') AS below
FROM ({ANOMALY_REPORT_SQL})
"""

LABEL_MART_SQL = f"""
SELECT d.unit_name, m.park_code, m.year, m.month, m.avg_ndvi
FROM ({_MONTHLY_SQL}) m JOIN ({_DIM_PARK_SQL}) d ON m.park_code = d.park_code
ORDER BY m.park_code, m.year, m.month
"""

AVAILABLE_RASTERS_SQL = f"""
SELECT d.unit_name, s.park_code, CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
       s.source_raster
FROM stats_snapshot s JOIN ({_DIM_PARK_SQL}) d ON s.park_code = d.park_code
ORDER BY d.unit_name, year, month
"""

OBSERVATION_STATS_SQL = f"""
SELECT f.park_code, f.date AS date_key, f.mean_ndvi, f.std_ndvi, a.z_score,
       CASE WHEN a.z_score IS NULL THEN 'N/A' WHEN abs(a.z_score) > 1.5 THEN 'anomaly' ELSE 'normal' END AS status
FROM stats_snapshot f LEFT JOIN ({_ANOMALIES_SQL}) a ON f.park_code = a.park_code AND f.date = a.date_key
"""

BROWSE_INDEX_SQL = f"""
WITH a AS ({AVAILABLE_RASTERS_SQL}),
f AS (SELECT park_code, year, month, min({{'r': source_raster, 'n': unit_name}}) AS m FROM a GROUP BY 1, 2, 3)
SELECT park_code, year, month, m.n AS unit_name, m.r AS source_raster,
       'processed/' || array_to_string(string_split(m.r, '_')[1:len(string_split(m.r, '_')) - 4], '_')
       || '/' || m.r AS url
FROM f ORDER BY park_code, year DESC, month
"""
