"""Channel groups: several channels subscribed under one name.

Membership is a small dimension table of (group_name, channel) pairs. It is
deduplicated, null channels are dropped, and names compare exactly. Joins to
the message log broadcast it while Spark finds it small enough; beyond that the
join shuffles on ``channel`` and adaptive execution splits a hot channel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ENVELOPE_COLUMNS


def membership(members: DataFrame) -> DataFrame:
    """Distinct (group_name, channel) pairs with a non-null channel."""
    return members.where(F.col("channel").isNotNull()).select("group_name", "channel").distinct()


CHANNEL_GROUPS_SQL = """
SELECT m.channel, m.timetoken, m.publisher, m.payload, g.group_name AS subscription
FROM channel_log m
JOIN (SELECT DISTINCT group_name, channel FROM group_members
      WHERE channel IS NOT NULL AND group_name IN ('fleet-eu', 'chat-rooms', 'no-such-group')) g
  ON m.channel = g.channel
"""


def subscribe_groups(messages: DataFrame, members: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Every message on a member channel of the named groups, once per matching group.

    ``subscription`` becomes the group name. Works on batch and streaming
    messages alike (a stream-static join); unknown groups add nothing.
    """
    wanted = list(dict.fromkeys(groups))
    pairs = membership(members).where(F.col("group_name").isin(wanted))
    joined = messages.join(pairs, "channel", "inner")
    return joined.select(
        "channel", "timetoken", "publisher", "payload", F.col("group_name").alias("subscription")
    )


SUBSCRIPTION_CHECK_SQL = """
SELECT l.channel, l.timetoken, l.publisher, l.payload, l.subscription,
       l.subscription IN (SELECT group_name FROM group_members) AS known_group
FROM channel_log l
WHERE l.subscription IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM group_members g
                  WHERE g.channel IS NOT NULL AND g.group_name = l.subscription AND g.channel = l.channel)
"""


def subscription_check(log: DataFrame, members: DataFrame) -> DataFrame:
    """Messages whose subscription names a group that does not hold their channel.

    ``known_group`` tells whether the subscription is a group name at all.
    """
    pairs = membership(members).select(F.col("group_name").alias("__g"), F.col("channel").alias("__c"))
    names = members.select(F.col("group_name").alias("__name")).distinct()
    tagged = log.where(F.col("subscription").isNotNull()).join(
        pairs, (F.col("subscription") == F.col("__g")) & (F.col("channel") == F.col("__c")), "left_anti"
    )
    return tagged.join(names, F.col("subscription") == F.col("__name"), "left").select(
        *ENVELOPE_COLUMNS, F.col("__name").isNotNull().alias("known_group")
    )


GROUP_LINEAGE_SQL = """
WITH m AS (SELECT DISTINCT group_name, channel FROM group_members WHERE channel IS NOT NULL),
s AS (SELECT channel, count(*) AS n, min(timetoken) AS lo, max(timetoken) AS hi FROM channel_log GROUP BY channel),
g AS (SELECT DISTINCT group_name FROM group_members)
SELECT g.group_name, coalesce(sum(s.n), 0) AS n_messages, count(s.channel) AS n_channels,
       min(s.lo) AS min_timetoken, max(s.hi) AS max_timetoken
FROM g LEFT JOIN m ON g.group_name = m.group_name LEFT JOIN s ON m.channel = s.channel
GROUP BY g.group_name
"""


def group_lineage(log: DataFrame, members: DataFrame) -> DataFrame:
    """Per group: messages on its member channels, channels carrying any, timetoken range.

    The log is first reduced to one row per channel, so the join involves only
    channel summaries, never messages.
    """
    stats = log.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("__n"), F.min("timetoken").alias("__lo"), F.max("timetoken").alias("__hi")
    )
    groups = members.select("group_name").distinct()
    pairs = membership(members)
    per_group = groups.join(pairs, "group_name", "left").join(stats, "channel", "left")
    return per_group.groupBy("group_name").agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_messages"),
        F.count("__n").alias("n_channels"),
        F.min("__lo").alias("min_timetoken"),
        F.max("__hi").alias("max_timetoken"),
    )
