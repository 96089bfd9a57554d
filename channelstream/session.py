"""Session helpers: work folders that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class NoCheckpointDir(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Streaming checkpoints, sinks and lineage cuts all live below it, so every
    executor and a restarted driver see the same files.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        raise NoCheckpointDir(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return current.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-specific folder below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/channelstream/{name}-{uuid.uuid4().hex}"


def read_stored(spark: SparkSession, schema: str | StructType, path: str) -> DataFrame:
    """Parquet files below ``path``; no rows when there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
