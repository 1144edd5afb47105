"""Stage boundaries: cut a DataFrame's lineage into the shared checkpoint folder.

Long chains (geometry, then scenes, then pixels) are checkpointed where one
stage hands a finished table to the next. The data is written once to
reliable storage, later stages read it instead of recomputing the chain
(which also survives lost executors), and query plans stay small.

The folder is the cluster's ``spark.checkpoint.dir``. When a session has
none, a folder inside the session's warehouse directory is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_checkpoints"


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, inside the shared checkpoint folder."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)
