"""How long stored messages waited until a source's commit consumed them.

A commit covers the timetokens above the position that the source had before, up to its
own. A position may also move back, so stretches of a channel can be covered several times.

All positions that were ever committed cut a channel into stretches. Each message is
placed in its stretch by one pass in order of timetoken (``prefix_aggregate``, which spreads a
busy channel over many tasks), and meets only the commits that cover that stretch, mostly
one for each source. Messages are never compared with a channel's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered import prefix_aggregate

CONSUMPTION_DELAY_SQL = """
WITH c AS (
  SELECT *, row_number() OVER w AS nth, lag(last_timetoken) OVER w AS before
  FROM source_offsets WINDOW w AS (PARTITION BY reference_name, channel ORDER BY committed_at, commit_id)),
k AS (SELECT reference_name, channel, last_timetoken AS final FROM c
      QUALIFY nth = max(nth) OVER (PARTITION BY reference_name, channel)),
m AS (SELECT k.reference_name, k.channel, k.final, l.timetoken, l.received_at,
             (SELECT min(c.committed_at) FROM c
              WHERE c.reference_name = k.reference_name AND c.channel = k.channel AND l.timetoken <= c.last_timetoken
                AND (c.before IS NULL OR l.timetoken > c.before) AND c.committed_at >= l.received_at) AS consumed_at
      FROM k LEFT JOIN channel_log l ON l.channel = k.channel)
SELECT reference_name, channel, count(consumed_at) AS n_consumed,
       count(*) FILTER (consumed_at IS NULL AND timetoken <= final) AS n_missed,
       count(timetoken) FILTER (consumed_at IS NULL AND (final IS NULL OR timetoken > final)) AS n_pending,
       sum(epoch_us(consumed_at) - epoch_us(received_at)) / (1000.0::DOUBLE * count(consumed_at)) AS mean_delay_ms,
       max(epoch_us(consumed_at) - epoch_us(received_at)) / 1000.0::DOUBLE AS max_delay_ms
FROM m GROUP BY ALL
"""

# Before every timetoken.
BEGINNING = -(2**63)

# A position lies behind all messages of its timetoken, whenever they arrived.
BEHIND_ALL = "9999-12-31 00:00:00"


def consumption_delay(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per source and channel: messages consumed, missed and pending, and the delay of those consumed.

    A message is consumed by the first commit that covers it and was made at or after its
    arrival. One that no commit consumed is pending if it lies beyond the current position,
    and missed otherwise.
    """
    key = ["reference_name", "channel"]
    beginning = F.lit(BEGINNING)
    in_order = Window.partitionBy(*key).orderBy("committed_at", "commit_id")
    commits = offsets.select(
        *key, "last_timetoken", "committed_at", F.row_number().over(in_order).alias("nth"),
        F.coalesce(F.lag("last_timetoken").over(in_order), beginning).alias("from"),
    )
    sources = commits.groupBy(*key).agg(F.max_by(F.struct("last_timetoken"), "nth")["last_timetoken"].alias("current"))
    cuts = offsets.where("last_timetoken IS NOT NULL AND channel IS NOT NULL").select("channel", F.col("last_timetoken").alias("cut")).distinct()

    stretches = sources.select("channel").distinct().select("channel", beginning.alias("cut")).union(cuts)
    covering = commits.select(*key, "from", "last_timetoken", "committed_at")
    on = (
        (F.col("s.reference_name") == F.col("c.reference_name")) & (F.col("s.channel") == F.col("c.channel"))
        & (F.col("cut") >= F.col("from")) & (F.col("cut") < F.col("last_timetoken"))
    )
    covered = sources.join(stretches, "channel").alias("s").join(covering.alias("c"), on, "left").groupBy(
        "s.reference_name", "s.channel", "cut", "current"
    ).agg(F.array_sort(F.collect_list("committed_at")).alias("commits"))

    moment = lambda arrival: F.struct(F.col("timetoken"), arrival.alias("arrival")).alias("moment")
    messages = log.join(sources.select("channel").distinct(), "channel", "left_semi").groupBy("channel", "timetoken", "received_at").agg(
        F.count(F.lit(1)).alias("n")
    ).select("channel", moment(F.col("received_at")), F.lit(None).cast("bigint").alias("cut"), "n")
    marks = cuts.select("channel", F.col("cut").alias("timetoken"), "cut").select(
        "channel", moment(F.lit(BEHIND_ALL).cast("timestamp")), "cut", F.lit(None).cast("bigint").alias("n")
    )
    placed = prefix_aggregate(messages.union(marks), ["channel"], "moment", "cut", "max", "behind").where("n IS NOT NULL").select(
        "channel", "moment", "n", F.coalesce("behind", beginning).alias("cut")
    )

    consumed_at = F.get(F.filter("commits", lambda at: at >= F.col("moment.arrival")), F.lit(0))
    waited = F.unix_micros("consumed_at") - F.unix_micros("moment.arrival")
    beyond = F.col("current").isNull() | (F.col("moment.timetoken") > F.col("current"))
    counted = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    left = F.col("consumed_at").isNull()
    delays = placed.join(covered, ["channel", "cut"]).withColumn("consumed_at", consumed_at).groupBy(*key).agg(
        counted(~left).alias("n_consumed"), counted(left & ~beyond).alias("n_missed"), counted(left & beyond).alias("n_pending"),
        F.sum(waited * F.col("n")).alias("waited"), F.max(waited).alias("longest"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return sources.join(delays, key, "left").select(
        *key, count("n_consumed"), count("n_missed"), count("n_pending"),
        (F.col("waited") / (F.lit(1000.0) * F.col("n_consumed"))).alias("mean_delay_ms"), (F.col("longest") / 1000.0).alias("max_delay_ms"),
    )
