"""Star-schema warehouse: staging, dimensions, fact, marts and checks.

Facts are statistics rows at area-code and date grain, repeats kept. Every
mart is a group-by that Spark combines map-side; the series marts (position,
rolling mean, slope) use :mod:`verdure.operators.series` so that one large
area code cannot pin a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.operators.series import null_safe_join, series_positions, trailing_mean

# Trend labels: slopes per observation beyond this magnitude are a trend.
TREND_TOLERANCE = 0.001
ROLLING_ROWS = 6

# Rows with the same area code and date keep a fixed order so that positions
# are reproducible; any order is allowed.
def _tie_order() -> list[F.Column]:
    return [
        F.col("mean_ndvi").asc_nulls_last(),
        F.col("std_ndvi").asc_nulls_last(),
        F.col("source_raster").asc_nulls_last(),
    ]


def stage_parks(boundaries: DataFrame) -> DataFrame:
    """Staged areas: one row per object_id with its code and name."""
    return boundaries.dropDuplicates(["object_id"]).select(
        F.col("unit_code").alias("park_code"), F.col("unit_name")
    )


def stage_facts(stats: DataFrame) -> DataFrame:
    """Staged statistics: five columns, repeats kept, ``date`` kept as is."""
    return stats.select("park_code", "date", "mean_ndvi", "std_ndvi", "source_raster")


def dim_park(stg_parks: DataFrame) -> DataFrame:
    """Area dimension; codes are not unique and rows are not merged."""
    return stg_parks.select("park_code", "unit_name")


def fact_ndvi(stg_ndvi: DataFrame) -> DataFrame:
    return stg_ndvi.select(
        "park_code", F.col("date").alias("date_key"), "mean_ndvi", "std_ndvi", "source_raster"
    )


def dim_date(stg_ndvi: DataFrame) -> DataFrame:
    """Observed dates only, not a calendar."""
    dates = stg_ndvi.select(F.col("date").alias("date_key")).where(F.col("date_key").isNotNull()).distinct()
    return dates.select(
        "date_key",
        F.year("date_key").cast("int").alias("year"),
        F.month("date_key").cast("int").alias("month"),
    )


def mart_ndvi_monthly(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        "park_code",
        F.year("date_key").cast("int").alias("year"),
        F.month("date_key").cast("int").alias("month"),
    ).agg(F.avg("mean_ndvi").alias("avg_ndvi"))


def mart_ndvi_seasonality(fact: DataFrame) -> DataFrame:
    return fact.groupBy("park_code", F.month("date_key").cast("int").alias("month")).agg(
        F.avg("mean_ndvi").alias("seasonal_avg_ndvi")
    )


def observation_index(fact: DataFrame) -> DataFrame:
    """1-based position of each observation in its area code's date order."""
    positioned = series_positions(
        fact.select("park_code", "date_key", "mean_ndvi", "std_ndvi", "source_raster"),
        "park_code",
        "date_key",
        _tie_order(),
        name="month_index",
    )
    return positioned.select("park_code", "date_key", "mean_ndvi", "month_index")


def mart_ndvi_trend(fact: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Mean over each observation and the ``rows - 1`` before it (rows, not months)."""
    positioned = series_positions(
        fact.select("park_code", "date_key", "mean_ndvi", "std_ndvi", "source_raster"),
        "park_code",
        "date_key",
        _tie_order(),
        name="month_index",
    )
    rolled = trailing_mean(positioned, "park_code", "month_index", "mean_ndvi", rows, "rolling_6mo_avg")
    return rolled.select("park_code", "date_key", "mean_ndvi", "rolling_6mo_avg")


def mart_ndvi_anomalies(fact: DataFrame) -> DataFrame:
    """z-score against the same code's same calendar month, sample deviation."""
    facts = fact.select("park_code", "date_key", "mean_ndvi", F.month("date_key").alias("__month"))
    groups = facts.groupBy("park_code", "__month").agg(
        F.avg("mean_ndvi").alias("__mu"), F.stddev_samp("mean_ndvi").alias("__sd")
    )
    joined = null_safe_join(facts, groups, ["park_code", "__month"])
    z = (F.col("mean_ndvi") - F.col("__mu")) / F.nullif(F.col("__sd"), F.lit(0.0))
    return joined.select("park_code", "date_key", "mean_ndvi", z.alias("z_score"))


def trend_label(slope: F.Column) -> F.Column:
    return (
        F.when(slope < -TREND_TOLERANCE, "declining")
        .when(slope > TREND_TOLERANCE, "improving")
        .otherwise("stable")
    )


def mart_declining_parks(fact: DataFrame) -> DataFrame:
    """Least-squares slope of mean NDVI per observation, with a trend label."""
    indexed = observation_index(fact)
    slopes = indexed.groupBy("park_code").agg(
        F.regr_slope(F.col("mean_ndvi"), F.col("month_index").cast("double")).alias("ndvi_slope")
    )
    slope = F.when(F.isnan("ndvi_slope"), F.lit(None).cast("double")).otherwise(F.col("ndvi_slope"))
    return slopes.select("park_code", slope.alias("ndvi_slope")).withColumn("trend_label", trend_label(F.col("ndvi_slope")))


def check_fact_grain(fact: DataFrame) -> DataFrame:
    """(park_code, date_key) pairs, NULL a value, that occur more than once."""
    return fact.groupBy("park_code", "date_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_null_keys(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count_if(F.col("park_code").isNull() | F.col("date_key").isNull()).cast("long").alias("null_keys")
    )


def check_orphans(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose code is in no dimension row; NULL codes never match."""
    codes = dim.select("park_code").where(F.col("park_code").isNotNull()).distinct()
    orphans = fact.join(codes, "park_code", "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_rows"))


def warehouse_checks(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per check with its failure count; every count must be 0."""
    grain = check_fact_grain(fact).agg(F.count(F.lit(1)).cast("long").alias("failures"))
    nulls = check_null_keys(fact).select(F.col("null_keys").alias("failures"))
    orphans = check_orphans(fact, dim).select(F.col("orphan_rows").alias("failures"))
    return (
        grain.select(F.lit("fact_grain").alias("check_name"), "failures")
        .unionByName(nulls.select(F.lit("null_keys").alias("check_name"), "failures"))
        .unionByName(orphans.select(F.lit("orphan_rows").alias("check_name"), "failures"))
    )


__all__ = [
    "stage_parks",
    "stage_facts",
    "dim_park",
    "fact_ndvi",
    "dim_date",
    "mart_ndvi_monthly",
    "mart_ndvi_seasonality",
    "observation_index",
    "mart_ndvi_trend",
    "mart_ndvi_anomalies",
    "mart_declining_parks",
    "check_fact_grain",
    "check_null_keys",
    "check_orphans",
    "warehouse_checks",
    "null_safe_join",
]
