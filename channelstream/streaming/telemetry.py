"""Hourly values of devices, kept by a stream of their readings.

A micro-batch first stores its readings by UTC day. Then it computes anew the hours it
has readings for, from all stored readings of those hours, and writes them to a folder of its
own. The newest version of each hour is the table, so a late reading changes its own
hour and no other, and redelivered copies count once however far apart they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timetoken import event_micros
from ..operators.payloads import readings
from ..session import read_stored
from .windows import EPOCH

_READINGS = f"publisher string, timetoken bigint, temp double, bat double, copy string, hour timestamp, {EPOCH} bigint, day date"
_VALUES = "n_readings bigint, min_temp double, max_temp double, mean_temp double, min_bat double"
_HOURLY = f"publisher string, hour timestamp, {_VALUES}, {EPOCH} bigint"


def hourly_values(rows: DataFrame) -> DataFrame:
    """Per publisher and hour: the number of distinct readings, their temperatures and least battery level."""
    return rows.dropDuplicates(["publisher", "timetoken", "copy"]).groupBy("publisher", "hour").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("mean_temp"),
        F.min("bat").alias("min_bat"),
    )


def start_telemetry_hourly(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly table at ``table`` up to date with the readings of a message stream."""
    micros, hour_length = event_micros("timetoken"), F.lit(3_600_000_000)
    hour = F.timestamp_micros(micros - F.pmod(micros, hour_length))
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    # What tells one reading from another besides publisher and timetoken, nulls apart from texts.
    copy = F.sha2(F.to_json(F.struct("channel", "subscription", "payload")), 256)
    found = readings(stream, copy.alias("copy")).select("publisher", "timetoken", "temp", "bat", "copy", hour.alias("hour"), day.alias("day"))

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{table}/readings/{EPOCH}={epoch_id}")
        # A replayed batch must not see what came after it, so that it writes the same again.
        stored = read_stored(spark, _READINGS, f"{table}/readings").where(F.col(EPOCH) <= epoch_id)
        touched = stored.where(F.col(EPOCH) == epoch_id).select("day", "publisher", "hour").distinct()
        changed = hourly_values(stored.join(touched, ["day", "publisher", "hour"], "left_semi"))
        changed.write.mode("overwrite").parquet(f"{table}/hourly/{EPOCH}={epoch_id}")

    writer = found.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_telemetry_hourly(spark: SparkSession, table: str) -> DataFrame:
    """One row per device and UTC hour with a reading."""
    values = [part.split()[0] for part in _VALUES.split(", ")]
    newest = F.max(F.struct(EPOCH, *values)).alias("newest")
    versions = read_stored(spark, _HOURLY, f"{table}/hourly").groupBy("publisher", "hour").agg(newest)
    return versions.select("publisher", "hour", *[f"newest.{value}" for value in values])
