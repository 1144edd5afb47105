"""Scene selection and monthly NDVI ingest over a folder of input tables.

The chain, for all areas and months at once: validated areas -> tile pairs ->
overlap areas and covers -> scene scores -> cover-day scores -> best day per
cover and month -> chosen scene per area and month -> mosaic inputs and
checks -> scene-set mosaics and NDVI -> area masks -> clipped NDVI -> zonal
statistics. Every step that can fail for one item emits a reject row instead
of stopping the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import ingest as ig
from verdure.operators import rasters as rs
from verdure.operators import scenes as sc
from verdure.operators import spatial as sp
from verdure.operators import zones as zn
from verdure.operators.mosaics import BLOCK_KEY, band_summaries, mosaic_blocks
from verdure.plans import zones as pz
from verdure.plans.rasters import raster_inventory
from verdure.plans.spatial import raster_grids, validated_zones
from verdure.sources import tables
from verdure.sources.blocks import store_mosaics, stored_blocks, stored_rasters
from verdure.sources.scratch import materialize, run_folder
from verdure.sources.sinks import append_stats, read_stats_table


@dataclass
class Selection:
    zones: DataFrame
    pairs: DataFrame
    covers: DataFrame
    large: DataFrame
    day_scores: DataFrame


def selection(spark: SparkSession, root: str) -> Selection:
    """Areas, tile pairs, covers and per-tile daily scene scores of ``root``.

    Covers and scores are checkpointed: the scoring, the choice and the
    mosaic inputs all read them, and they come from per-area geometry work
    and XML parsing.
    """
    zones = validated_zones(spark, root)
    tiles = pz.read_tile_index(spark, root)
    pairs = sp.zone_tile_join(zones, tiles)
    projected = sp.projected_pairs(pairs, zones, tiles)
    overlaps = sp.tile_overlap_area(projected)
    covers = materialize(sp.enumerate_covers(projected, overlaps))
    day_scores = materialize(sc.tile_day_scores(sc.scene_scores(tables.scene_files(spark, root, ["path", "body"]))))
    return Selection(zones, pairs, covers, sp.large_areas(projected, overlaps), day_scores)


def common_days(spark: SparkSession, root: str) -> DataFrame:
    s = selection(spark, root)
    return sc.common_days(s.covers, sc.scene_listing(tables.read_table(spark, root, "scene_files", ["path"])))


def cover_scores(spark: SparkSession, root: str) -> DataFrame:
    s = selection(spark, root)
    return sc.cover_scores(s.covers, s.day_scores)


def best_day_per_cover(spark: SparkSession, root: str) -> DataFrame:
    return sc.best_day_per_cover(cover_scores(spark, root))


def chosen_scenes(s: Selection, items: DataFrame | None = None) -> DataFrame:
    covers = s.covers if items is None else s.covers.join(items.select("object_id").distinct(), "object_id", "left_semi")
    best = sc.best_day_per_cover(sc.cover_scores(covers, s.day_scores))
    if items is not None:
        best = best.join(items.select("object_id", "year", "month"), ["object_id", "year", "month"], "left_semi")
    return sc.select_scenes(best, covers)


def scenes_of_any_size(s: Selection, items: DataFrame | None = None) -> DataFrame:
    """Chosen scenes, with those of areas that have too many tiles to list their covers."""
    large = sc.select_large_scenes(s.large, s.day_scores)
    if items is not None:
        large = large.join(items.select("object_id", "year", "month"), ["object_id", "year", "month"], "left_semi")
    return chosen_scenes(s, items).unionByName(large)


def select_scenes(spark: SparkSession, root: str) -> DataFrame:
    return chosen_scenes(selection(spark, root))


def refresh_score_cache(spark: SparkSession, root: str) -> DataFrame:
    """Two refreshes of an initially empty cover-day score cache.

    The first scores every cover day; the second finds nothing unseen and
    returns the cache unchanged, with the same rows.
    """
    s = selection(spark, root)
    empty = spark.createDataFrame([], "tiles array<string>, date date, score double")
    once = sc.refresh_score_cache(empty, s.covers, s.day_scores)
    return sc.refresh_score_cache(once, s.covers, s.day_scores)


def locally_available_cover(spark: SparkSession, root: str) -> DataFrame:
    s = selection(spark, root)
    return sc.locally_available_cover(s.covers, sc.held_scenes(raster_inventory(spark, root)))


@dataclass
class Ingest:
    selected: DataFrame
    inputs: DataFrame
    checks: DataFrame
    blocks: DataFrame
    clips: DataFrame
    sizes: DataFrame
    zones: DataFrame

    @property
    def clipped(self) -> DataFrame:
        return ig.clipped_pixels(self.clips)

    @property
    def usable(self) -> DataFrame:
        return ig.usable_inputs(self.inputs, self.checks)


def ingest_plan(
    spark: SparkSession, root: str, selected: DataFrame | None = None, s: Selection | None = None, store: str | None = None, whole: bool = False, once: bool = False
) -> Ingest:
    """The mosaic-to-clip chain for ``selected`` scenes, by default those of every area-month.

    Each stage's output is checkpointed before the next reads it: chosen
    scenes, mosaic inputs, area masks, mosaics and clips. Without ``whole``
    only blocks under an area are merged. With ``store``, mosaics come from the
    raster store there, which first gets those that it lacks. ``once`` is for jobs that need
    nothing but the clips and hardly read them twice: ``blocks`` hold NDVI only, and clips,
    which take far more room than the mosaics they are cut from, aren't checkpointed.
    """
    s = s or selection(spark, root)
    selected = materialize(chosen_scenes(s) if selected is None else selected)
    headers = tables.band_headers(spark, root)
    inputs = materialize(ig.mosaic_inputs(selected, rs.parsed_headers(headers)))
    checks = ig.check_mosaic_inputs(inputs)
    usable = materialize(ig.usable_inputs(inputs, checks))
    zones_needed = s.zones.join(selected.select("object_id").distinct(), "object_id", "left_semi")
    pairs_needed = s.pairs.join(selected.select("object_id").distinct(), "object_id", "left_semi")
    spans = materialize(sp.zone_spans(sp.zone_grids(zones_needed, pairs_needed, raster_grids(spark, root))))
    areas, months = ig.area_blocks(spans), ig.clip_months(selected, checks, usable)
    delivered = tables.band_blocks(spark, root, keep_copies=True)
    if store:
        store_mosaics(spark, store, usable, headers, delivered)
        blocks = stored_blocks(spark, store, usable)
    else:
        wanted = None if whole else areas.join(months, ["object_id", "epsg", "res"])
        blocks = mosaic_blocks(usable, headers, delivered, wanted)
        blocks = materialize(blocks.select(*BLOCK_KEY, "ndvi") if once else blocks)
    clips = ig.clip_to_zones(months, areas, blocks)
    return Ingest(selected, inputs, checks, blocks, clips if once else materialize(clips), ig.area_sizes(usable, spans), s.zones)


def write_raster_blocks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored red, near-infrared and NDVI raster of every area-month with a chosen scene.

    Areas with the same tiles and day share their rasters. The store is filled twice, and
    the second run finds nothing to do. Returns a summary of each raster as stored.
    """
    store = store or run_folder(spark, "rasters")
    selected = materialize(chosen_scenes(selection(spark, root)))
    headers = tables.band_headers(spark, root)
    inputs = ig.mosaic_inputs(selected, rs.parsed_headers(headers))
    usable = materialize(ig.usable_inputs(inputs, ig.check_mosaic_inputs(inputs)))
    for _ in range(2):
        store_mosaics(spark, store, usable, headers, tables.band_blocks(spark, root, keep_copies=True))
    keys = ["object_id", "year", "month"]
    months = usable.select(*keys, "date", "scene_key").distinct()
    return months.join(stored_rasters(spark, store, usable), "scene_key").select(
        *keys, "band", "date", "n_pixels", "n_valid", "min_value", "max_value", "mean_value"
    )


def check_mosaic_inputs(spark: SparkSession, root: str) -> DataFrame:
    selected = materialize(chosen_scenes(selection(spark, root)))
    return ig.check_mosaic_inputs(ig.mosaic_inputs(selected, rs.parsed_headers(tables.band_headers(spark, root))))


def mosaic_bands(spark: SparkSession, root: str) -> DataFrame:
    p = ingest_plan(spark, root, whole=True)
    return ig.mosaic_bands(p.blocks, p.usable)


def clip_to_zones(spark: SparkSession, root: str) -> DataFrame:
    return ingest_plan(spark, root).clipped


def zonal_stats(spark: SparkSession, root: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """NDVI statistics of every area-month with a chosen scene.

    They are also appended to the table ``park_ndvi_stats`` under ``out``, by default a new
    folder. Area-months without a valid pixel are added to ``rejects`` beside it. With
    ``store``, mosaics are kept in the raster store there for later runs.
    """
    out = out or run_folder(spark, "zonal_stats")
    p = ingest_plan(spark, root, store=store)
    stats = materialize(ig.zonal_stats(p.clips, p.zones))
    append_stats(spark, ig.statistics_rows(stats), f"{out}/park_ndvi_stats")
    keys = ["object_id", "year", "month"]
    empty = p.selected.select(*keys, "date").join(stats.select(*keys), keys, "left_anti")
    empty.withColumn("reason", F.lit("no_valid_pixels")).write.mode("append").parquet(f"{out}/rejects")
    return stats


def build_overviews(spark: SparkSession, root: str) -> DataFrame:
    return ig.build_overviews(ingest_plan(spark, root).clips)


def clip_qa(spark: SparkSession, root: str) -> DataFrame:
    p = ingest_plan(spark, root)
    return ig.clip_qa(p.clipped, p.sizes)


STEPS = ("select_scene", "mosaic", "ndvi", "clip", "zonal_stats")


@dataclass
class IngestRun:
    items: DataFrame
    pending: DataFrame
    rejects: DataFrame


def run_ingest(spark: SparkSession, root: str, target: str, overwrite: bool = False, store: str | None = None) -> IngestRun:
    """Append the statistics of requested area-months to the table at ``target``.

    Work items are the requested area-months; those already recorded are
    skipped unless ``overwrite``. Rejects carry (object_id, year, month,
    step, reason) for the first step that failed. A cover with a tile or band
    missing is rejected, since its statistics would hold for a part of the
    area only. With ``store``, mosaics are kept in the raster store there.
    """
    s = selection(spark, root)
    requests = tables.ingest_requests(spark, root)
    items = materialize(zn.work_grid(zn.resolve_zones(requests, s.zones), requests))
    pending = materialize(zn.pending_work(items, s.zones, tables.stats_snapshot(spark, root, ["park_code", "year", "month"]), overwrite))
    p = ingest_plan(spark, root, scenes_of_any_size(s, pending), s, store, whole=True)
    keys = ["object_id", "year", "month"]

    no_scene = pending.join(p.selected, keys, "left_anti").select(*keys, F.lit("select_scene").alias("step"), F.lit("no_acceptable_scene").alias("reason"))
    bad_mosaic = p.checks.where(F.col("error").isNotNull()).groupBy(*keys).agg(F.min("error").alias("reason")).select(
        *keys, F.lit("mosaic").alias("step"), "reason"
    )
    complete = ig.complete_months(p.inputs)
    partial = p.inputs.select(*keys).distinct().join(complete, keys, "left_anti").join(bad_mosaic, keys, "left_anti")
    bad_mosaic = bad_mosaic.unionByName(partial.select(*keys, F.lit("mosaic").alias("step"), F.lit("incomplete_cover").alias("reason")))
    scene_of = p.inputs.where(F.col("path").isNotNull()).select(*keys, "scene_key").distinct()
    ndvi_gate = materialize(ig.scene_ndvi_qa(stored_rasters(spark, store, p.usable) if store else band_summaries(p.blocks)))
    bad_ndvi = scene_of.join(ndvi_gate.where(~F.col("passed")), "scene_key").select(
        *keys, F.lit("ndvi").alias("step"), F.lit("ndvi_qa_failed").alias("reason")
    )
    good_scenes = ndvi_gate.where(F.col("passed")).select("scene_key")
    clips = p.clips.join(scene_of.join(complete, keys, "left_semi"), keys).join(good_scenes, "scene_key", "left_semi").drop("scene_key")
    qa = materialize(ig.clip_qa(ig.clipped_pixels(clips), p.sizes))
    attempted = p.selected.select(*keys).join(bad_mosaic.select(*keys), keys, "left_anti").join(bad_ndvi.select(*keys), keys, "left_anti")
    no_clip = attempted.join(qa.select(*keys), keys, "left_anti").select(*keys, F.lit("clip").alias("step"), F.lit("no_overlap").alias("reason"))
    bad_clip = qa.where(~F.col("passed")).select(*keys, F.lit("clip").alias("step"), F.lit("clip_qa_failed").alias("reason"))
    passed = clips.join(qa.where(F.col("passed")).select(*keys), keys, "left_semi")
    stats = materialize(ig.zonal_stats(passed, p.zones))
    no_valid = qa.where(F.col("passed")).select(*keys).join(stats.select(*keys), keys, "left_anti").select(
        *keys, F.lit("zonal_stats").alias("step"), F.lit("no_valid_pixels").alias("reason")
    )
    rejects = no_scene.unionByName(bad_mosaic).unionByName(bad_ndvi).unionByName(no_clip).unionByName(bad_clip).unionByName(no_valid)
    order = F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("step"))
    first = rejects.groupBy(*keys).agg(F.min(F.struct(order.alias("o"), "step", "reason")).alias("__r")).select(
        *keys, F.col("__r.step").alias("step"), F.col("__r.reason").alias("reason")
    )
    append_stats(spark, ig.statistics_rows(stats), target)
    return IngestRun(items, pending, materialize(first))


def ingest_monthly_ndvi(spark: SparkSession, root: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The statistics table at ``target``, by default a new one, after one ingest run."""
    target = target or f"{run_folder(spark, 'ingest')}/park_ndvi_stats"
    run_ingest(spark, root, target, overwrite)
    return read_stats_table(spark, target)


def reingest_monthly_ndvi(spark: SparkSession, root: str) -> DataFrame:
    """Statistics rows of every requested area-month, recorded or not (overwrite)."""
    return ingest_monthly_ndvi(spark, root, overwrite=True)


def ingest_run_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per requested area-month of one ingest run: added, skipped or failed, with the failing step."""
    run = run_ingest(spark, root, target or f"{run_folder(spark, 'ingest')}/park_ndvi_stats")
    items, pending, rejects = run.items, run.pending, run.rejects
    keys = ["object_id", "year", "month"]
    added = items.select(*keys).join(rejects.select(*keys), keys, "left_anti").join(pending.select(*keys), keys, "left_semi")
    report = (
        items.select(*keys)
        .join(pending.select(*keys).withColumn("__pending", F.lit(True)), keys, "left")
        .join(added.withColumn("__added", F.lit(True)), keys, "left")
        .join(rejects, keys, "left")
    )
    status = F.when(F.col("__pending").isNull(), "skipped").when(F.col("__added"), "added").otherwise("failed")
    return report.select(*keys, status.alias("status"), "step", "reason")


def run_totals(report: DataFrame) -> DataFrame:
    """Item count per status of a run report."""
    return report.groupBy("status").agg(F.count(F.lit(1)).alias("items"))


def ingest_run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Requested area-months per status of one ingest run."""
    return run_totals(ingest_run_report(spark, root))
