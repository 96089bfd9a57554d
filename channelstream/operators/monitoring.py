"""Watching channels and sources: bursts, peak load, who publishes where, and how far sources lag.

Hours, minutes and days are whole ones of origination time in UTC, taken from the
timetoken by integer division. Every report aggregates before it ranks or compares, so
a busy channel costs as many rows as it has hours or minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timetoken import event_time
from .offsets import CURRENT_OFFSETS_CTE, latest_offsets

# Ticks of 100 ns.
MINUTE = 600_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

PUBLISHER_FIRST_SEEN_SQL = """
SELECT publisher, channel, make_timestamp(min(timetoken) // 10) AS first_seen,
       make_timestamp(max(timetoken) // 10) AS last_seen
FROM channel_log WHERE publisher IS NOT NULL GROUP BY publisher, channel
"""


def publisher_first_seen(log: DataFrame) -> DataFrame:
    """First and last origination time of each publisher on each channel."""
    seen = log.where("publisher IS NOT NULL").groupBy("publisher", "channel").agg(
        F.min("timetoken").alias("first"), F.max("timetoken").alias("last")
    )
    return seen.select(
        "publisher", "channel", event_time("first").alias("first_seen"), event_time("last").alias("last_seen")
    )


OFFSET_LAG_TIME_SQL = (
    "WITH "
    + CURRENT_OFFSETS_CTE
    + """SELECT reference_name, o.channel, last_timetoken, newest AS newest_timetoken,
       CASE WHEN newest <= last_timetoken THEN 0 ELSE newest // 10 - last_timetoken // 10 END AS lag_micros
FROM current_offsets o LEFT JOIN (SELECT channel, max(timetoken) AS newest FROM channel_log GROUP BY channel) l
  ON o.channel = l.channel"""
)


def offset_lag_time(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per committed key, the time from its position to the channel's newest message, in microseconds."""
    newest = log.groupBy("channel").agg(F.max("timetoken").alias("newest_timetoken"))
    lag = F.expr("newest_timetoken div 10 - last_timetoken div 10")
    return latest_offsets(offsets).join(newest, "channel", "left").select(
        "reference_name",
        "channel",
        "last_timetoken",
        "newest_timetoken",
        F.when(lag < 0, F.lit(0).cast("long")).otherwise(lag).alias("lag_micros"),
    )


TRAFFIC_SPIKES_SQL = """
WITH hours AS (SELECT channel, timetoken // 36000000000 AS h, count(*) AS n_messages FROM channel_log GROUP BY ALL),
judged AS (SELECT a.channel, a.h, a.n_messages, coalesce(sum(b.n_messages), 0) AS n_before
           FROM hours a LEFT JOIN hours b
             ON a.channel IS NOT DISTINCT FROM b.channel AND b.h BETWEEN a.h - 24 AND a.h - 1
           WHERE a.h >= (SELECT min(h) + 24 FROM hours) GROUP BY ALL)
SELECT channel, make_timestamp(h * 3600000000) AS hour, n_messages, CAST(n_before AS BIGINT) AS n_before
FROM judged WHERE n_messages >= 10 AND 24 * n_messages > 5 * n_before
"""


def traffic_spikes(log: DataFrame, times: int = 5, least: int = 10, hours: int = 24) -> DataFrame:
    """Hours with over ``times`` the channel's hourly average of the ``hours`` before, silent ones included.

    Hours with fewer than ``least`` messages are no spikes, and those too close to the
    start of the log to have all the hours before them are not judged.
    """
    hour = F.expr(f"timetoken div {HOUR}")
    counts = log.groupBy("channel", hour.alias("h")).agg(F.count(F.lit(1)).alias("n_messages"))
    before = Window.partitionBy("channel").orderBy("h").rangeBetween(-hours, -1)
    judged = counts.withColumn("n_before", F.coalesce(F.sum("n_messages").over(before), F.lit(0).cast("long")))
    spike = (F.col("n_messages") >= least) & (hours * F.col("n_messages") > times * F.col("n_before"))
    return judged.where(spike & (F.col("h") >= log.agg(F.min(hour)).scalar() + hours)).select(
        "channel", event_time(F.col("h") * HOUR).alias("hour"), "n_messages", "n_before"
    )


CHANNEL_THROUGHPUT_SQL = """
WITH minutes AS (SELECT channel, timetoken // 600000000 AS m, count(*) AS n, sum(coalesce(strlen(payload), 0)) AS b
                 FROM channel_log GROUP BY ALL)
SELECT channel, DATE '1970-01-01' + CAST(m // 1440 AS INTEGER) AS day, count(*) AS n_minutes,
       list_sort(list(n))[(count(*) * 99 + 99) // 100] AS messages_p99,
       CAST(list_sort(list(b))[(count(*) * 99 + 99) // 100] AS BIGINT) AS bytes_p99
FROM minutes GROUP BY channel, m // 1440
"""


def channel_throughput(log: DataFrame, percent: int = 99) -> DataFrame:
    """Messages and payload bytes of a busy minute: per channel and day, that percentile of its minutes with messages.

    The percentile is a value that occurred, never interpolated; a day has at most 1,440 minutes to sort.
    """
    minutes = log.groupBy("channel", F.expr(f"timetoken div {MINUTE}").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("b")
    )
    days = minutes.groupBy("channel", F.expr(f"m div {DAY // MINUTE}").cast("int").alias("d")).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.sort_array(F.collect_list("n")).alias("n"),
        F.sort_array(F.collect_list("b")).alias("b"),
    )
    place = F.expr(f"int((n_minutes * {percent} + 99) div 100)")
    return days.select(
        "channel",
        F.date_from_unix_date("d").alias("day"),
        "n_minutes",
        F.element_at("n", place).alias("messages_p99"),
        F.element_at("b", place).alias("bytes_p99"),
    )
