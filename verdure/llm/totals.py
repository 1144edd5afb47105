"""Running totals over a global order, without one task seeing all rows.

Rows are range-partitioned by the order. Each partition's sum is one row of a small
table, whose own running total gives every partition its offset; inside a partition a
window adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.sources.scratch import materialize


def with_running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` plus, for each name in ``totals``, the sum of its column over all earlier rows.

    ``{name}_in_all`` holds the sum over all rows.

    Rows that tie on ``order`` take the order in which they were read, so any number of
    equal rows spreads over partitions. The result is computed from a checkpoint: every
    pass sees the same partitions.
    """
    spread = (
        df.withColumns({f"_own_{name}": value for name, value in totals.items()})
        .withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*order, F.col("_tie"))
        .withColumn("_part", F.spark_partition_id())
    )
    spread = materialize(spread)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy("_part").agg(*[F.sum(f"_own_{n}").alias(f"_all_{n}") for n in totals])
    offsets = offsets.select(
        "_part",
        *[F.coalesce(F.sum(f"_all_{n}").over(before), F.lit(0)).alias(f"_from_{n}") for n in totals],
        *[F.sum(f"_all_{n}").over(Window.partitionBy()).alias(f"{n}_in_all") for n in totals],
    )
    inside = Window.partitionBy("_part").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    return (
        spread.join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumns({n: F.col(f"_from_{n}") + F.coalesce(F.sum(f"_own_{n}").over(inside), F.lit(0)) for n in totals})
        .drop("_part", "_tie", *[f"{p}_{n}" for n in totals for p in ("_own", "_from")])
    )
