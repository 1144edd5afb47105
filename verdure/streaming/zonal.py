"""Restartable stream that loads zonal statistics as band rasters arrive.

The band-header table is read as a file stream with ``availableNow``. Each
micro-batch names newly arrived rasters; the area-months whose chosen scene
uses any of them are run through the mosaic-to-statistics chain once every
tile of their cover has both bands; until then they wait. Scenes are chosen once, when the
stream starts. The rows are appended with the once-only rule of the statistics table (an
anti-join on ``source_raster``), so a replayed batch adds nothing. Whole
rasters arrive in one batch, never parts of one, because a header row is the
unit the stream takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.operators import ingest as ig
from verdure.operators import rasters as rs
from verdure.plans import ingest as pi
from verdure.sources import tables
from verdure.sources.scratch import materialize
from verdure.sources.sinks import append_stats, read_stats_table
from verdure.streaming.scenes import stream_path


def run_incremental_zonal_stats(
    spark: SparkSession,
    root: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Append statistics for area-months touched by newly arrived rasters; return the table."""
    source = tables.table_path(root, "band_headers")
    schema = spark.read.parquet(source).schema
    arrivals = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, source))
    selection = pi.selection(spark, root)
    chosen = materialize(pi.scenes_of_any_size(selection))

    def load(batch: DataFrame, epoch: int) -> None:
        new_paths = batch.select("path").distinct()
        headers = rs.parsed_headers(tables.band_headers(spark, root))
        keys = ["object_id", "year", "month"]
        inputs = ig.mosaic_inputs(chosen, headers)
        touched = inputs.join(new_paths, "path", "left_semi").select(*keys).distinct().join(ig.complete_months(inputs), keys, "left_semi")
        if touched.isEmpty():
            return
        plan = pi.ingest_plan(spark, root, chosen.join(touched, keys, "left_semi"), selection)
        stats = ig.statistics_rows(ig.zonal_stats(plan.clips, plan.zones))
        append_stats(spark, stats, target)

    query = (
        arrivals.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stats_table(spark, target)
