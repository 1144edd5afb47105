"""Scene listing, scene scores and the choice of a scene per area and month.

A scene is one tile on one day. Its score is cloud % plus nodata %, lower is
better. A cover is an ordered list of tiles whose union contains an area; it
is scored per day as a position-weighted mean of its tiles' scene scores.

Many areas share the same covers (every small area on a busy tile has the
cover of that one tile), so cover-day scores are computed once per distinct
tile list and joined back to the areas that use it.
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions import names
from verdure.functions.metadata import scene_percentages
from verdure.schemas import BANDS

# Weights of the first five tiles of a cover, by position; later tiles weigh 0.
POSITION_WEIGHTS = (1.0, 0.7, 0.5, 0.4, 0.3)
MAX_ACCEPTED_SCORE = 150.0


def scene_listing(scene_files: DataFrame) -> DataFrame:
    """Distinct (tile, date) pairs of the archive paths that parse to a real date."""
    parsed = scene_files.select(names.archive_tile(F.col("path")).alias("tile"), names.archive_date(F.col("path")).alias("date"))
    return parsed.where(F.col("tile").isNotNull() & F.col("date").isNotNull()).distinct()


def scene_scores(scene_files: DataFrame) -> DataFrame:
    """One scored row per distinct metadata path."""
    files = scene_files.dropDuplicates(["path"]).select("path", "body")
    parsed = files.select(
        "path",
        names.archive_tile(F.col("path")).alias("tile"),
        names.archive_date(F.col("path")).alias("date"),
        scene_percentages(F.col("body")).alias("__p"),
    )
    return parsed.select(
        "path",
        "tile",
        "date",
        F.col("__p.cloud_pct").alias("cloud_pct"),
        F.col("__p.nodata_pct").alias("nodata_pct"),
        F.col("__p.readable").alias("readable"),
        (F.col("__p.cloud_pct") + F.col("__p.nodata_pct")).alias("score"),
    )


def tile_day_scores(scores: DataFrame) -> DataFrame:
    """One score per (tile, date): that of its best readable scene, whatever its sequence number."""
    dated = scores.where(F.col("tile").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("tile", "date").agg(F.min(F.when(F.col("readable"), F.col("score"))).alias("score"), F.bool_or("readable").alias("readable"))


def scene_scores_by_tile_month(scores: DataFrame) -> DataFrame:
    """Scenes, readable scenes, best score and its day per tile and month."""
    valid = scores.where(F.col("tile").isNotNull() & F.col("date").isNotNull())
    best = F.min(F.when(F.col("score").isNotNull(), F.struct("score", "date")))
    return (
        valid.groupBy("tile", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_scenes"),
            F.count_if(F.col("readable")).cast("long").alias("n_readable"),
            best.alias("__b"),
        )
        .select("tile", "year", "month", "n_scenes", "n_readable", F.col("__b.score").alias("best_score"), F.col("__b.date").alias("best_date"))
    )


def band_manifest(listing: DataFrame, bands: tuple[str, ...] = BANDS) -> DataFrame:
    """Source location and local file name of each band of each listed scene."""
    parts = names.tile_parts(F.col("tile"))
    exploded = listing.select("tile", "date", F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"))
    y, m, d = F.year("date"), F.month("date"), F.dayofmonth("date")
    return exploded.select(
        "tile",
        "date",
        "band",
        parts["utm_zone"].alias("utm_zone"),
        parts["lat_band"].alias("lat_band"),
        parts["square"].alias("square"),
        F.format_string("tiles/%d/%s/%s/%d/%d/%d/0/R10m/%s.jp2", parts["utm_zone"], parts["lat_band"], parts["square"], y, m, d, F.col("band")).alias("source_uri"),
        F.format_string("%s_%d_%d_%d_%s.jp2", F.col("tile"), y, m, d, F.col("band")).alias("file_name"),
    )


def _weight(pos: Column) -> Column:
    weights = F.array(*[F.lit(w) for w in POSITION_WEIGHTS])
    return F.when(pos < len(POSITION_WEIGHTS), F.element_at(weights, pos + 1)).otherwise(F.lit(0.0))


def _combo_days(covers: DataFrame, day_rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """Days on which every tile of a distinct tile list has a row in ``day_rows``.

    Returns (tiles, date, parts) where ``parts`` holds (pos, value columns)
    sorted by position.
    """
    combos = covers.select("tiles").distinct()
    members = combos.select("tiles", F.posexplode("tiles").alias("pos", "tile"))
    joined = members.join(day_rows, "tile")
    grouped = joined.groupBy("tiles", "date").agg(
        F.array_sort(F.collect_list(F.struct("pos", *value_cols))).alias("parts")
    )
    return grouped.where(F.size("parts") == F.size("tiles"))


def common_days(covers: DataFrame, listing: DataFrame) -> DataFrame:
    """Cover and date pairs where every tile of the cover has a scene."""
    days = _combo_days(covers, listing.select("tile", "date").distinct(), [])
    per_cover = covers.select("object_id", "cover_rank", "tiles").join(days.select("tiles", "date"), "tiles")
    return per_cover.select(
        "object_id", "cover_rank", "date", F.year("date").alias("year"), F.month("date").alias("month")
    )


def _score_parts(days: DataFrame) -> DataFrame:
    """Weighted score of (tiles, date, parts) rows.

    Weights are normalised over the first five positions and the products are
    summed in position order. Any unreadable scene, weighted or not, leaves
    the day without a score.
    """
    total = F.aggregate(F.col("parts"), F.lit(0.0), lambda acc, p: acc + _weight(p["pos"]))
    weighted = F.aggregate(
        F.col("parts"), F.lit(0.0), lambda acc, p: acc + p["score"] * (_weight(p["pos"]) / F.col("__total"))
    )
    all_readable = F.forall(F.col("parts"), lambda p: F.coalesce(p["readable"], F.lit(False)))
    return days.withColumn("__total", total).select("tiles", "date", F.when(all_readable, weighted).alias("score"))


def combo_day_scores(covers: DataFrame, day_scores: DataFrame) -> DataFrame:
    """Weighted score per distinct tile list and common day."""
    return _score_parts(_combo_days(covers, day_scores.select("tile", "date", "score", "readable"), ["score", "readable"]))


def score_tile_list_days(candidates: DataFrame, day_scores: DataFrame) -> DataFrame:
    """Weighted scores of given (tiles, date) pairs only."""
    members = candidates.select("tiles", "date", F.posexplode("tiles").alias("pos", "tile"))
    joined = members.join(day_scores.select("tile", "date", "score", "readable"), ["tile", "date"])
    parts = joined.groupBy("tiles", "date").agg(F.array_sort(F.collect_list(F.struct("pos", "score", "readable"))).alias("parts"))
    return _score_parts(parts.where(F.size("parts") == F.size("tiles")))


def cover_scores(covers: DataFrame, day_scores: DataFrame) -> DataFrame:
    scored = combo_day_scores(covers, day_scores)
    return covers.select("object_id", "cover_rank", "tiles").join(scored, "tiles").select(
        "object_id", "cover_rank", "date", "score"
    )


def best_day_per_cover(scores: DataFrame) -> DataFrame:
    """Lowest-scoring day of each cover and month; the earliest wins a tie."""
    scored = scores.where(F.col("score").isNotNull())
    best = scored.groupBy("object_id", "cover_rank", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.min(F.struct("score", "date")).alias("__b")
    )
    return best.select("object_id", "cover_rank", "year", "month", F.col("__b.date").alias("date"), F.col("__b.score").alias("score"))


def select_scenes(best_days: DataFrame, covers: DataFrame, max_score: float = MAX_ACCEPTED_SCORE) -> DataFrame:
    """First cover by rank whose best day scores at most ``max_score``, per area and month."""
    accepted = best_days.where(F.col("score") <= F.lit(float(max_score)))
    first = accepted.groupBy("object_id", "year", "month").agg(
        F.min(F.struct("cover_rank", "date", "score")).alias("__c")
    )
    chosen = first.select(
        "object_id", "year", "month",
        F.col("__c.cover_rank").alias("cover_rank"), F.col("__c.date").alias("date"), F.col("__c.score").alias("score"),
    )
    return chosen.join(covers.select("object_id", "cover_rank", "tiles"), ["object_id", "cover_rank"]).select(
        "object_id", "year", "month", "cover_rank", "tiles", "date", "score"
    )


@F.pandas_udf(T.ArrayType(T.StringType()))
def _greedy_cover(names: pd.Series, pieces: pd.Series, scenes: pd.Series) -> pd.Series:
    """Tiles that have a scene and together hit every piece, most new pieces first; None if they can't."""

    def choose(names: list[str], pieces: list[list[int]], scores: dict[str, float]) -> list[str] | None:
        left, chosen = [set(p) for p in pieces], []
        while left:
            hits = Counter(i for piece in left for i in piece if names[i] in scores)
            if not hits:
                return None
            best = min(hits, key=lambda i: (-hits[i], scores[names[i]], i))
            chosen.append(best)
            left = [piece for piece in left if best not in piece]
        return [names[i] for i in sorted(chosen)]

    given = ({x["tile"]: x["score"] for x in json.loads(s)} for s in scenes)
    return pd.Series([choose(list(n), json.loads(p), s) for n, p, s in zip(names, pieces, given)], dtype=object)


def select_large_scenes(areas: DataFrame, day_scores: DataFrame, max_score: float = MAX_ACCEPTED_SCORE) -> DataFrame:
    """The best day of each month for areas with too many tiles to list their covers.

    ``areas`` are :func:`~verdure.operators.spatial.large_areas`. On each day a small set of
    the tiles with a readable scene is chosen that covers the whole area, and scored like
    any cover. Days without such a set don't count. Same columns as :func:`select_scenes`,
    without a rank.
    """
    readable = day_scores.where("readable").select("tile", "date", "score")
    days = areas.select("object_id", F.explode("names").alias("tile")).join(readable, "tile")
    days = days.groupBy("object_id", "date").agg(F.to_json(F.collect_list(F.struct("tile", "score"))).alias("scenes"))
    tiles = _greedy_cover(F.col("names"), F.to_json("pieces"), F.col("scenes")).alias("tiles")
    covers = days.join(areas, "object_id").select("object_id", "date", tiles).where("tiles IS NOT NULL AND size(tiles) > 0")
    scored = covers.join(score_tile_list_days(covers.select("tiles", "date").distinct(), day_scores), ["tiles", "date"])
    best = scored.where(F.col("score") <= max_score).groupBy("object_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.min(F.struct("score", "date", "tiles")).alias("b")
    )
    return best.select("object_id", "year", "month", F.lit(None).cast("int").alias("cover_rank"), "b.tiles", "b.date", "b.score")


def refresh_score_cache(cache: DataFrame, covers: DataFrame, day_scores: DataFrame) -> DataFrame:
    """Score only tile-list days missing from ``cache`` and add the successes.

    ``cache`` holds (tiles, date, score); tile order is part of the key and
    cached values win. Days that cannot be scored are not cached, so they are
    tried again on the next refresh.
    """
    candidates = _combo_days(covers, day_scores.select("tile", "date"), []).select("tiles", "date")
    unseen = candidates.join(cache.select("tiles", "date"), ["tiles", "date"], "left_anti")
    fresh = score_tile_list_days(unseen, day_scores).where(F.col("score").isNotNull())
    return cache.select("tiles", "date", "score").unionByName(fresh.select("tiles", "date", "score"))


def held_scenes(inventory: DataFrame) -> DataFrame:
    """(tile, date) pairs for which both bands are held locally."""
    raw = inventory.where((F.col("stage") == "raw") & F.col("error").isNull())
    return raw.groupBy("tile", "date").agg(F.count_distinct("band").alias("__n")).where(F.col("__n") == len(BANDS)).select("tile", "date")


def locally_available_cover(covers: DataFrame, held: DataFrame) -> DataFrame:
    """Per area and month, the first cover whose every tile has both bands held on one day.

    The earliest such day of that cover is chosen; an area-month with a held
    cover needs no fresh download.
    """
    days = _combo_days(covers, held.select("tile", "date"), []).select("tiles", "date")
    per_cover = covers.select("object_id", "cover_rank", "tiles").join(days, "tiles")
    first = per_cover.groupBy("object_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.min(F.struct("cover_rank", "date")).alias("__c")
    )
    chosen = first.select("object_id", "year", "month", F.col("__c.cover_rank").alias("cover_rank"), F.col("__c.date").alias("date"))
    return chosen.join(covers.select("object_id", "cover_rank", "tiles"), ["object_id", "cover_rank"]).select(
        "object_id", "year", "month", "cover_rank", "tiles", "date"
    )
