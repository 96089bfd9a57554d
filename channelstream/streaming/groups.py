"""A running subscription to channel groups whose membership changes.

Membership is stored in versions, each a folder ``version=<number>`` of ``group_name, channel``.
The stream looks up the newest version at the start of every micro-batch, so a channel
that joins or leaves a group takes effect with the next batch, without a restart. The
version that a batch used is kept with the stream's progress: a batch that is repeated
after a failure gives the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.groups import membership, subscribe_groups
from ..schema import ENVELOPE_COLUMNS, ENVELOPE_READ
from ..session import read_stored

VERSION, BATCH = "version", "batch"


def store_membership(members: DataFrame, path: str, version: int) -> None:
    """Add a version of the membership table; running subscriptions take it up."""
    membership(members).write.parquet(f"{path}/{VERSION}={version}")


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The highest version that is stored; versions without a row do not count."""
    return read_stored(spark, f"{VERSION} int", path).agg(F.max(VERSION)).first()[0]


def start_group_subscription(
    stream: DataFrame, members_path: str, sink: str, checkpoint: str, interval: str = "10 seconds"
) -> StreamingQuery:
    """Receive every message of all groups, once per group that holds its channel when it is read."""

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        place = f"{checkpoint}/membership/{BATCH}={number}"
        used = read_stored(spark, f"{VERSION} int", place).first()
        version = used.version if used else newest_version(spark, members_path)
        if not used:
            spark.createDataFrame([(version,)], f"{VERSION} int").coalesce(1).write.mode("overwrite").parquet(place)
        members = read_stored(spark, "group_name string, channel string", f"{members_path}/{VERSION}={version}")
        groups = members.select("group_name").distinct()
        received = subscribe_groups(batch, members, [r.group_name for r in groups.collect()])
        received.write.mode("overwrite").parquet(f"{sink}/{BATCH}={number}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(processingTime=interval).start()


def read_received(spark: SparkSession, sink: str) -> DataFrame:
    """All messages that a group subscription has received."""
    return read_stored(spark, ENVELOPE_READ, sink).select(*ENVELOPE_COLUMNS)
