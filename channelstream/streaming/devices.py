"""Current state of devices, kept by a stream.

The stream's state holds each publisher's latest reading. A micro-batch writes the
rows of the publishers it heard from to a folder of its own, which a replay of the
batch overwrites. The latest reading over all folders is the table: neither a late
message nor a repeated batch can set a device back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.payloads import latest_reading, readings
from ..session import read_stored
from .windows import EPOCH

DEVICE_STATE = "publisher string, timetoken bigint, payload string, temp double, bat double, ok boolean"


def start_device_status(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the state table at ``table`` up to date with the readings of a message stream."""

    def write_updates(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{EPOCH}={epoch_id}")

    updates = latest_reading(readings(stream)).writeStream.outputMode("update").foreachBatch(write_updates)
    updates = updates.option("checkpointLocation", checkpoint)
    updates = updates.trigger(availableNow=True) if available_now else updates.trigger(processingTime="1 minute")
    return updates.start()


def read_device_status(spark: SparkSession, table: str) -> DataFrame:
    """One row per device: its latest reading."""
    return latest_reading(read_stored(spark, DEVICE_STATE, table)).drop("payload")
