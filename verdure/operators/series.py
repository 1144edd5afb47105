"""Ordered-series helpers that stay balanced when one series is huge.

A ``Window.partitionBy(key)`` sends every row of a key to one task, and
adaptive execution cannot split a window partition. An area code (or the
NULL code) may hold a large share of all observations, so the positions and
rolling means of a series are built from aggregates and joins instead:

* positions: count rows per (key, date), take running sums over the distinct
  dates of each key (a calendar-bounded window), and number the few rows that
  share a date;
* rolling means: every row contributes to the next ``k`` positions of its
  series, and a group-by on (key, position) combines them.

Both group-bys combine map-side and both joins are equi-joins that adaptive
execution can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.sources.scratch import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def series_positions(
    df: DataFrame,
    key: str,
    order: str,
    tiebreak: list[Column],
    name: str = "position",
) -> DataFrame:
    """Add the 1-based position of each row within its ``key`` ordered by ``order``.

    Rows with equal ``order`` are numbered by ``tiebreak``. NULL keys form one
    series, like any other key.
    """
    counts = df.groupBy(key, order).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, order, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    joined = null_safe_join(df, offsets, [key, order])
    within = Window.partitionBy(key, order).orderBy(*tiebreak)
    return joined.withColumn(name, (F.col("__before") + F.row_number().over(within)).cast("int")).drop("__before")


def trailing_mean(
    positioned: DataFrame,
    key: str,
    position: str,
    value: str,
    rows: int,
    name: str,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``rows - 1`` rows before it in its series."""
    spread = positioned.select(
        key,
        F.explode(F.sequence(F.col(position), F.col(position) + F.lit(rows - 1))).alias("__target"),
        F.col(value).alias("__v"),
    )
    means = spread.groupBy(key, "__target").agg(F.avg("__v").alias(name))
    means = means.withColumnRenamed("__target", position)
    return null_safe_join(positioned, means, [key, position], "left")


def spread_row_number(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add the 1-based row number of each row within ``key`` ordered by ``order``.

    For keys with too many rows for one task. The rows are range-partitioned
    and sorted on (key, order), so one key may span many tasks. Each row takes
    its index inside its task, fixed by a checkpoint; a count per (key, task),
    one row per pair, gives every task's offset within the key.
    """
    ordered = df.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    tagged = materialize(ordered.withColumn("__id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__task", F.shiftright("__id", 33))
    per_task = tagged.groupBy(key, "__task").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(key, "__task", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    joined = null_safe_join(tagged, offsets, [key, "__task"])
    number = F.col("__before") + F.col("__id") - F.col("__first") + 1
    return joined.withColumn(name, number.cast("long")).drop("__id", "__task", "__first", "__before")
