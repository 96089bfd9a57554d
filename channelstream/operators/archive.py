"""Archive of distinct messages by UTC day of origination.

An update adds files to the days that gain messages and touches no other file. It
looks for copies only in the days that the new messages belong to. What an
interrupted update has already added counts as archived, so running it again
completes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timetoken import event_micros
from ..schema import ENVELOPE_COLUMNS
from ..session import read_stored

MICROS_PER_DAY = 86_400_000_000

ARCHIVE = "channel string, timetoken bigint, publisher string, payload string, subscription string, added_by string, day date"


def _identity() -> list:
    """What makes two messages copies; the payload counts by its digest."""
    return [F.col(c) for c in ENVELOPE_COLUMNS if c != "payload"] + [F.sha2("payload", 256).alias("digest")]


def update_archive(messages: DataFrame, path: str) -> DataFrame:
    """Add the messages that the archive at ``path`` lacks; report what became of each day.

    Returns one row per archived day: its messages, their timetoken range, and whether the
    day is ``new``, ``changed`` or ``kept``. The days of the new messages are listed on
    the driver, to read only those partitions of the archive.
    """
    spark, update = messages.sparkSession, uuid.uuid4().hex
    micros, day_length = event_micros("timetoken"), F.lit(MICROS_PER_DAY)
    utc_day = F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day_length), day_length).cast("int"))
    incoming = messages.select(*ENVELOPE_COLUMNS, utc_day.alias("day"))
    days = [row.day for row in incoming.select("day").distinct().collect()]
    archived = read_stored(spark, ARCHIVE, path).where(F.col("day").isin(days)).select("day", *_identity())
    incoming = incoming.select("*", _identity()[-1]).dropDuplicates(["channel", "timetoken", "publisher", "subscription", "digest"])
    same = [incoming[c].eqNullSafe(archived[c]) for c in archived.columns]
    gained = incoming.join(archived, same, "left_anti").drop("digest").withColumn("added_by", F.lit(update))
    gained.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)

    n_added = F.count_if(F.col("added_by") == update)
    return (
        read_stored(spark, ARCHIVE, path)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("timetoken").alias("min_timetoken"),
            F.max("timetoken").alias("max_timetoken"),
            F.when(n_added == 0, "kept").when(n_added == F.count(F.lit(1)), "new").otherwise("changed").alias("change"),
        )
    )
