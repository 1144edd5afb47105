"""Restartable stream of scene metadata files into a scene-score table.

Files are read with Spark's file stream source and ``availableNow``, so a
run processes everything that arrived since the last run and stops; the
checkpoint records which files were taken, so a restart never takes a file
twice. Each micro-batch is scored and appended with an anti-join on the
path, which keeps the table one row per path even when a batch is replayed
after a failure or a file is delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdure.operators import scenes as sc
from verdure.sources.sinks import is_directory, path_exists

SCENE_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("tile", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("cloud_pct", T.DoubleType()),
        T.StructField("nodata_pct", T.DoubleType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def stream_path(spark: SparkSession, table: str) -> str:
    """A file-stream path for a table stored as a folder or as one file."""
    return table if is_directory(spark, table) else f"{table.rstrip('/')}*"


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def run_scene_metadata_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Score every metadata file that arrived in ``source`` into ``target``; return the table."""
    schema = spark.read.parquet(source).schema
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(spark, source))

    def load(batch: DataFrame, epoch: int) -> None:
        scored = sc.scene_scores(batch.select("path", "body"))
        done = read_table_or_empty(spark, target, SCENE_SCORE_SCHEMA).select("path")
        fresh = scored.join(done, "path", "left_anti")
        fresh.select(*SCENE_SCORE_SCHEMA.fieldNames()).write.mode("append").parquet(target)

    query = (
        files.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table_or_empty(spark, target, SCENE_SCORE_SCHEMA)
