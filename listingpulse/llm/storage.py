"""Where intermediate results of corpus jobs live.

Everything goes to the session's shared folder, so a lost executor never takes results with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from listingpulse.sources import sinks


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, also for checkpoints from now on unless it has another for them."""
    folder = sinks.shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses; nothing is created."""
    return f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`settled`, as a compressed Parquet table whose columns can be pruned."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
