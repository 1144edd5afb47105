"""What the statistics table lacks, holds from another day, or should not hold at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.operators.scenes import score_tile_list_days
from verdure.schemas import BANDS

_MONTH = ["object_id", "year", "month"]


def _coded(selected: DataFrame, zones: DataFrame) -> DataFrame:
    return selected.select(*_MONTH, "date", "tiles", "score").join(zones.select("object_id", "park_code"), "object_id")


def backfill_plan(selected: DataFrame, zones: DataFrame, recorded: DataFrame, inventory: DataFrame) -> DataFrame:
    """Area-months with an acceptable scene but no statistics, and how many band files to fetch.

    ``recorded`` has ``park_code, year, month``. Areas without a code have no records.
    """
    keys = ["park_code", "year", "month"]
    open_months = _coded(selected, zones).join(recorded.select(*keys).distinct(), keys, "left_anti")
    held = inventory.where("stage = 'raw' AND error IS NULL").select("tile", "date", "band", F.lit(1).alias("held")).distinct()
    # Many areas need the same scenes, so files are counted once per tile list and day.
    scenes = open_months.select("tiles", "date").distinct()
    files = scenes.withColumn("tile", F.explode("tiles")).withColumn("band", F.explode(F.array(*map(F.lit, BANDS))))
    missing = files.join(held, ["tile", "date", "band"], "left").groupBy("tiles", "date").agg(F.count_if(F.col("held").isNull()).cast("int").alias("files_missing"))
    return open_months.join(missing, ["tiles", "date"]).select(*_MONTH, "date", "tiles", "score", "files_missing")


def outdated_statistics(selected: DataFrame, zones: DataFrame, recorded: DataFrame, day_scores: DataFrame) -> DataFrame:
    """Recorded area-months of which no record is from today's best day.

    ``recorded`` has ``park_code, date, year, month``. ``recorded_date`` is the latest one, and
    ``recorded_score`` what the chosen tiles score on it, NULL if they have no score then.
    """
    records = recorded.select("park_code", "date", "year", "month").distinct().withColumnRenamed("date", "recorded")
    joined = _coded(selected, zones).join(records, ["park_code", "year", "month"])
    last = joined.groupBy(*_MONTH, "date", "tiles", "score").agg(F.max("recorded").alias("recorded_date"), F.bool_or(F.col("recorded") == F.col("date")).alias("current"))
    stale = last.where("NOT current").drop("current")
    days = stale.select("tiles", F.col("recorded_date").alias("date")).distinct()
    scores = score_tile_list_days(days, day_scores).select("tiles", F.col("date").alias("recorded_date"), F.col("score").alias("recorded_score"))
    return stale.join(scores, ["tiles", "recorded_date"], "left").select(*_MONTH, "date", "tiles", "score", "recorded_date", "recorded_score")


def judge_statistics(stats: DataFrame, dim_park: DataFrame) -> DataFrame:
    """``stats`` plus ``reason``: why a row can't stay in a table with one row per known area and day.

    ``null_key`` and ``orphan`` rows have no code or an unknown one. Of rows with one code and
    date the last by ``source_raster`` stays; the others are a ``repeat``.
    """
    known = dim_park.where("park_code IS NOT NULL").select("park_code", F.lit(True).alias("known")).distinct()
    joined = stats.join(known, "park_code", "left")
    turn = F.row_number().over(Window.partitionBy("park_code", "date").orderBy(F.desc("source_raster")))
    sound = joined.where("known").withColumn("reason", F.when(turn > 1, "repeat"))
    rest = joined.where("known IS NULL").withColumn("reason", F.when(F.col("park_code").isNull(), "null_key").otherwise("orphan"))
    return sound.unionByName(rest).select(*stats.columns, "reason")
