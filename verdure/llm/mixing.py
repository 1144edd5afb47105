"""Mix sources to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.text import WORD
from verdure.llm.totals import with_running_totals

MOST_REPEATS = 3


def source_targets(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Share the words of all sources by weight; none gets over ``most`` times its own.

    ``sizes`` has ``source`` and ``source_size``. Sources weigh 1, 2, 3 and again, by
    code point, null last. What a source can't take is shared out again among the rest.
    That ends where every open source gets the same words per unit of weight, so it is
    solved at once: in order of limit per weight, the sources before the first that stays
    open are full.

    Works on one row per source and adds ``target`` and ``source_start``, the words of
    all sources before it.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = named.rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns(
        {
            "weight": (F.row_number().over(named) - 1) % 3 + 1,
            "source_start": F.coalesce(F.sum("source_size").over(earlier), F.lit(0)),
            "limit": F.col("source_size") * most,
        }
    )
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    share = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(full), F.lit(0))) / F.sum("weight").over(rest)
    sizes = sizes.withColumn("share", share)
    open_share = F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(whole)
    return sizes.withColumn("level", open_share).select(
        "source", "source_size", "source_start", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def mix_sources(docs: DataFrame, labels: DataFrame | None = None, seed: int = 17, most: int = MOST_REPEATS) -> DataFrame:
    """How often each document enters a mix that meets every source's target.

    A document's size is its number of words. Whole passes over a source come first. The
    words still missing are drawn without replacement, better documents more often: each
    document gets an exponential key divided by its weight, keys are sorted within the
    source, and documents are taken while their middle word is inside the budget. A source
    therefore misses its target by half a document at most. ``labels`` (``doc_id``,
    ``quality``) weigh documents labelled good 2 and bad ones 0.5; all others weigh 1.

    Keys depend on the seed, the id and the text only, so reruns agree. Returns
    ``doc_id, source, text_key, size, source_size, target, copies, taken``. Null sources
    are one source, null or empty texts have size 0 and are never taken,
    repeated rows are drawn one by one, and other columns are ignored.
    """
    text_key = F.xxhash64("text")
    sized = docs.select(
        F.col("doc_id").cast("long"), "source", text_key.alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    weight = F.lit(1.0)
    if labels is not None:
        sized = sized.join(labels.groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", "left")
        weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)), "text_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = sized.withColumn("draw", -F.log(uniform) / weight)
    placed = with_running_totals(sized, [F.col("source").asc_nulls_last(), F.col("draw")], {"before": F.col("size")})
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), most)
    mixed = placed.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    missing = F.col("target") - F.col("passes") * F.col("source_size")
    drawn = F.col("before") - F.col("source_start") + F.col("size") / 2 <= missing
    return (
        mixed.withColumn("passes", passes)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("passes") + F.when(drawn, 1).otherwise(0)).otherwise(0).cast("int"))
        .select("doc_id", "source", "text_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )
