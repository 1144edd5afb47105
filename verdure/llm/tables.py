"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from verdure.sources.scratch import run_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet and read again.

    Unlike a checkpoint, the table is compressed, is read by column, and has a known
    size, so Spark broadcasts it in a join only if it is small.
    """
    folder = run_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
