"""Warehouse and report jobs against their plain-SQL statements, plus hand cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.operators import warehouse as wh
from verdure.plans import reports as rp
from verdure.plans import warehouse as pw

from .conftest import assert_same, data_dir, duck, rows_of

JOBS = [
    (pw.dim_park, pw.DIM_PARK_SQL),
    (pw.fact_ndvi, pw.FACT_NDVI_SQL),
    (pw.dim_date, pw.DIM_DATE_SQL),
    (pw.mart_ndvi_monthly, pw.MART_NDVI_MONTHLY_SQL),
    (pw.mart_ndvi_seasonality, pw.MART_NDVI_SEASONALITY_SQL),
    (pw.observation_index, pw.OBSERVATION_INDEX_SQL),
    (pw.mart_ndvi_trend, pw.MART_NDVI_TREND_SQL),
    (pw.mart_ndvi_anomalies, pw.MART_NDVI_ANOMALIES_SQL),
    (pw.mart_declining_parks, pw.MART_DECLINING_PARKS_SQL),
    (pw.check_fact_grain, pw.CHECK_FACT_GRAIN_SQL),
    (pw.check_null_keys, pw.CHECK_NULL_KEYS_SQL),
    (pw.check_orphans, pw.CHECK_ORPHANS_SQL),
    (rp.anomaly_points, rp.ANOMALY_POINTS_SQL),
    (rp.anomaly_counts, rp.ANOMALY_COUNTS_SQL),
    (rp.zone_scorecard, rp.ZONE_SCORECARD_SQL),
    (rp.yearly_means, rp.YEARLY_MEANS_SQL),
    (rp.ndvi_distribution, rp.NDVI_DISTRIBUTION_SQL),
    (rp.anomaly_report, rp.ANOMALY_REPORT_SQL),
    (rp.anomaly_summary, rp.ANOMALY_SUMMARY_SQL),
    (rp.label_mart, rp.LABEL_MART_SQL),
    (rp.available_rasters, rp.AVAILABLE_RASTERS_SQL),
    (rp.observation_stats, rp.OBSERVATION_STATS_SQL),
    (rp.browse_index, rp.BROWSE_INDEX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql, digits=8)


FACT_SCHEMA = T.StructType(
    [
        T.StructField("park_code", T.StringType()),
        T.StructField("date_key", T.DateType()),
        T.StructField("mean_ndvi", T.DoubleType()),
        T.StructField("std_ndvi", T.DoubleType()),
        T.StructField("source_raster", T.StringType()),
    ]
)


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_rolling_mean_counts_rows_not_months(spark):
    dates = [dt.date(2020, m, 1) for m in (1, 2, 5, 6, 7, 11, 12)]
    facts = _facts(spark, [("A", d, 0.1 * (i + 1), 0.0, f"r{i}") for i, d in enumerate(dates)])
    got = [round(r["rolling_6mo_avg"], 9) for r in wh.mart_ndvi_trend(facts).orderBy("date_key").collect()]
    assert got == [0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.45]


def test_slope_labels_and_single_observation(spark):
    facts = _facts(
        spark,
        [
            ("A", dt.date(2020, 1, 1), 0.5, 0.0, "a1"),
            ("A", dt.date(2020, 2, 1), 0.4, 0.0, "a2"),
            ("A", dt.date(2020, 3, 1), 0.3, 0.0, "a3"),
            ("B", dt.date(2020, 1, 1), 0.3, 0.0, "b1"),
        ],
    )
    got = {r["park_code"]: (r["ndvi_slope"], r["trend_label"]) for r in wh.mart_declining_parks(facts).collect()}
    assert round(got["A"][0], 9) == -0.1 and got["A"][1] == "declining"
    assert got["B"] == (None, "stable")


def test_z_scores_use_sample_deviation(spark):
    rows = [("A", dt.date(2018 + i, 6, 1), 0.25, 0.0, f"j{i}") for i in range(5)]
    rows.append(("A", dt.date(2024, 6, 1), 0.75, 0.0, "j5"))
    rows.append(("B", dt.date(2024, 6, 1), 0.75, 0.0, "b"))
    z = sorted((r["park_code"], None if r["z_score"] is None else round(r["z_score"], 6)) for r in wh.mart_ndvi_anomalies(_facts(spark, rows)).collect())
    assert z == [("A", -0.408248)] * 5 + [("A", 2.041241), ("B", None)]


def test_checks_on_bad_facts(spark):
    facts = _facts(
        spark,
        [
            ("A", dt.date(2020, 1, 1), 0.1, 0.0, "x"),
            ("A", dt.date(2020, 1, 1), 0.1, 0.0, "x"),
            (None, dt.date(2020, 2, 1), 0.1, 0.0, "y"),
            ("X", dt.date(2020, 3, 1), 0.1, 0.0, "z"),
        ],
    )
    dim = spark.createDataFrame([("A", "Alpha")], "park_code string, unit_name string")
    assert rows_of(wh.check_fact_grain(facts)) == [("A", dt.date(2020, 1, 1), 2)]
    assert rows_of(wh.check_null_keys(facts)) == [(1,)]
    assert rows_of(wh.check_orphans(facts, dim)) == [(2,)]


def test_build_warehouse_writes_tables_then_raises(spark, scratch_dir):
    root = data_dir("sf0.01")
    with pytest.raises(pw.WarehouseCheckError) as err:
        pw.build_warehouse(spark, root, database="wh_test", location=scratch_dir)
    assert err.value.failures
    for name in ["dim_park", "dim_date", "fact_ndvi", "mart_ndvi_monthly", "mart_ndvi_seasonality",
                 "mart_ndvi_trend", "mart_ndvi_anomalies", "mart_declining_parks"]:
        assert spark.table(f"wh_test.{name}").count() > 0
    assert_same(pw.warehouse_check_report(spark, root), duck(root), pw.BUILD_WAREHOUSE_SQL)


def test_spread_row_number_matches_a_window_across_tasks(spark):
    from pyspark.sql import Window

    from verdure.operators.series import spread_row_number

    # One hot key holding most rows, a few small keys and a NULL key, unordered.
    df = spark.range(60000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).when(F.col("id") % 10 == 8, F.lit(None)).otherwise(F.col("id") % 7).alias("k"),
        ((F.col("id") * 7919) % 60013).alias("o"),
        F.col("id"),
    )
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = spread_row_number(df, "k", [F.col("o"), F.col("id")], "n").select("id", "n")
        got_rows = {r["id"]: r["n"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("o", "id")))
    want_rows = {r["id"]: r["n"] for r in want.select("id", "n").collect()}
    assert got_rows == want_rows
