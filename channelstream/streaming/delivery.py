"""Delivery of messages in the order of their origination, from a stream that mixes them up.

A message may arrive until ``WAIT`` after its event time. A run first lets the stream sort
all new arrivals into late ones and waiting ones, each in files of their own. Then it
releases the waiting messages whose time is over: no later arrival can belong before
them. A release is sorted by channel and timetoken over many tasks, so a busy channel
spreads over several files, which follow one another in its order.

The log must grow in the order of arrival from run to run; within a run, neither the order
of rows nor the cut into batches matters. A release counts once its commit is written. One
that was interrupted is written anew by the next run.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timetoken import event_micros
from ..schema import ENVELOPE_COLUMNS
from ..session import read_stored
from .windows import EPOCH, await_query

# How long after its event time a message is waited for.
WAIT = timedelta(minutes=10)

_MICROSECOND = timedelta(microseconds=1)

_ENVELOPE = "channel string, timetoken bigint, publisher string, payload string, subscription string"
_ARRIVED = f"{_ENVELOPE}, received_at timestamp, {EPOCH} bigint, late boolean, hour bigint"
_DELIVERED = f"{_ENVELOPE}, part int, rank bigint, release bigint"
_STARTS = "channel string, part int, before bigint, n bigint, release bigint"
_COMMITS = "release bigint, until bigint"
_HOUR = 3_600_000_000


def _hour(micros: Column) -> Column:
    return F.call_function("div", micros, F.lit(_HOUR))


def _sort_arrivals(stream: DataFrame, folder: str, checkpoint: str, wait: int) -> None:
    """Store new arrivals, late and waiting ones apart, by hour of event time."""
    micros = event_micros("timetoken")
    late = F.coalesce(F.unix_micros("received_at") > micros + F.lit(wait), F.lit(False))
    arrivals = stream.select(*ENVELOPE_COLUMNS, "received_at", late.alias("late"), _hour(micros).alias("hour"))

    def store(batch: DataFrame, epoch_id: int) -> None:
        by_hour = batch.hint("rebalance", "late", "hour")
        by_hour.write.mode("overwrite").partitionBy("late", "hour").parquet(f"{folder}/arrived/{EPOCH}={epoch_id}")

    query = arrivals.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    await_query(query.trigger(availableNow=True).start())


def _release(spark: SparkSession, folder: str, wait: int, ended: bool) -> None:
    """Deliver the waiting messages whose time is over, or all if the log has ended."""
    done = read_stored(spark, _COMMITS, f"{folder}/commits").agg(F.max("release").alias("release"), F.max("until").alias("until")).first()
    release = 0 if done.release is None else done.release + 1
    arrived = read_stored(spark, _ARRIVED, f"{folder}/arrived")
    newest = arrived.agg(F.max(F.unix_micros("received_at")), F.max(event_micros("timetoken"))).first()
    if newest[1] is None:
        return
    # Whatever arrives from now on, at the newest arrival's time or later, belongs at this moment or after it.
    until = newest[1] + 1 if ended else None if newest[0] is None else newest[0] - wait
    if until is None or (done.until is not None and until <= done.until):
        return
    micros = event_micros("timetoken")
    due = arrived.where(~F.col("late") & (F.col("hour") <= _hour(F.lit(until))) & (micros < until))
    if done.until is not None:
        due = due.where((F.col("hour") >= _hour(F.lit(done.until))) & (micros >= done.until))

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("part", "channel").orderBy("timetoken")
    (
        due.select(*ENVELOPE_COLUMNS)
        .repartitionByRange(n, "channel", "timetoken")
        .withColumn("part", F.spark_partition_id())
        .withColumn("rank", F.rank().over(within).cast("bigint"))
        .write.mode("overwrite").parquet(f"{folder}/delivered/release={release}")
    )

    # How many of a channel's messages left before each part: those of earlier releases and of earlier parts.
    earlier = read_stored(spark, _STARTS, f"{folder}/starts").where(F.col("release") < release)
    counts = read_stored(spark, _DELIVERED, f"{folder}/delivered").where(F.col("release") == release)
    counts = counts.groupBy("channel", "part").agg(F.count(F.lit(1)).alias("n"))
    before = earlier.groupBy("channel").agg(F.lit(-1).alias("part"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("channel").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.unionByName(before).withColumn("before", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    starts.where("part >= 0").write.mode("overwrite").parquet(f"{folder}/starts/release={release}")
    spark.range(1).select(F.lit(until).cast("bigint").alias("until")).write.mode("overwrite").parquet(f"{folder}/commits/release={release}")


def deliver_in_order(stream: DataFrame, folder: str, checkpoint: str, wait: timedelta = WAIT, ended: bool = False) -> None:
    """Take in what the stream of log rows has to offer, then deliver what is due.

    ``ended`` says that nothing more will arrive, so that no message is kept waiting.
    A message that comes after its time was released, because the log did not grow in
    order of arrival, stays among the arrivals and is not delivered.
    """
    micros = wait // _MICROSECOND
    _sort_arrivals(stream, folder, checkpoint, micros)
    _release(stream.sparkSession, folder, micros, ended)


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered envelopes with their ``position`` on the channel, from 1; equal timetokens share one."""
    rows = read_stored(spark, _DELIVERED, f"{folder}/delivered")
    committed = read_stored(spark, _COMMITS, f"{folder}/commits").select("release")
    starts = read_stored(spark, _STARTS, f"{folder}/starts").join(committed, "release", "left_semi")
    starts = starts.select("before", *[F.col(c).alias(f"start_{c}") for c in ("release", "part", "channel")])
    same = [F.col(c).eqNullSafe(F.col(f"start_{c}")) for c in ("release", "part", "channel")]
    return rows.join(starts, same).select(*ENVELOPE_COLUMNS, (F.col("before") + F.col("rank")).alias("position"))


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """The report of late messages: envelopes with ``received_at``."""
    return read_stored(spark, _ARRIVED, f"{folder}/arrived").where("late").select(*ENVELOPE_COLUMNS, "received_at")
