"""Committed consumer positions.

The offset table is a history of commits: a key (reference_name, channel) is
committed many times. A key's current position is its latest commit (by
``committed_at``, ties by ``commit_id``), even when an earlier commit held a
larger timetoken. Resolving it is one partially aggregated ``max_by``, never a
window over the whole history. Writing a position is an append of a new commit,
which makes the table an upsert log: matched keys advance, new keys appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ENVELOPE_COLUMNS, OFFSETS
from ..session import read_stored

CURRENT_OFFSETS_CTE = """
current_offsets AS (
  SELECT reference_name, channel, commit_id, last_timetoken, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY reference_name, channel
                                 ORDER BY committed_at DESC, commit_id DESC) AS rn
    FROM source_offsets) WHERE rn = 1)
"""

LATEST_OFFSETS_SQL = "WITH " + CURRENT_OFFSETS_CTE + "SELECT * FROM current_offsets"


def latest_offsets(offsets: DataFrame) -> DataFrame:
    """The current commit of every (reference_name, channel)."""
    latest = F.max_by(
        F.struct("commit_id", "last_timetoken", "committed_at"), F.struct("committed_at", "commit_id")
    )
    return (
        offsets.groupBy("reference_name", "channel")
        .agg(latest.alias("__c"))
        .select("reference_name", "channel", "__c.commit_id", "__c.last_timetoken", "__c.committed_at")
    )


RESUME_FROM_OFFSETS_SQL = (
    "WITH "
    + CURRENT_OFFSETS_CTE
    + """SELECT o.reference_name, l.channel, l.timetoken, l.publisher, l.payload, l.subscription
FROM current_offsets o JOIN channel_log l ON l.channel = o.channel
WHERE o.last_timetoken IS NULL OR l.timetoken > o.last_timetoken"""
)


def _pending(log: DataFrame, current: DataFrame) -> DataFrame:
    """Messages beyond each key's current position (all of them when it is null)."""
    pos = current.select("reference_name", F.col("channel").alias("__o_channel"), F.col("last_timetoken").alias("__last"))
    cond = (F.col("channel") == F.col("__o_channel")) & (
        F.col("__last").isNull() | (F.col("timetoken") > F.col("__last"))
    )
    return log.join(pos, cond, "inner")


def resume_from_offsets(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """For every key, the stored messages originated after its current position."""
    return _pending(log, latest_offsets(offsets)).select("reference_name", *ENVELOPE_COLUMNS)


OFFSET_BACKLOG_SQL = (
    "WITH "
    + CURRENT_OFFSETS_CTE
    + """SELECT o.reference_name, o.channel, o.last_timetoken, count(l.timetoken) AS n_pending,
       max(l.timetoken) AS max_pending_timetoken
FROM current_offsets o LEFT JOIN channel_log l
  ON l.channel = o.channel AND (o.last_timetoken IS NULL OR l.timetoken > o.last_timetoken)
GROUP BY ALL"""
)


def offset_backlog(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per key: current position, stored messages still beyond it, and the newest of them.

    Each message is counted once, between the two committed positions of its channel
    that it lies between; a source's backlog is the sum of the counts from its own on.
    """
    current = latest_offsets(offsets)
    floor = F.lit(-(2**63))  # where a source without a position begins
    begin = F.coalesce("last_timetoken", floor)
    steps = current.groupBy("channel").agg(F.array_sort(F.collect_set(begin)).alias("steps"))
    between = (
        log.select("channel", "timetoken")
        .join(steps, "channel")
        .withColumn("after", F.array_max(F.filter("steps", lambda s: (s < F.col("timetoken")) | (s == floor))))
        .where("after IS NOT NULL")
        .groupBy("channel", "after")
        .agg(F.count(F.lit(1)).alias("n"), F.max("timetoken").alias("newest"))
    )
    pending = (
        current.join(between, (current.channel == between.channel) & (between.after >= begin))
        .groupBy("reference_name", current.channel)
        .agg(F.sum("n").alias("n_pending"), F.max("newest").alias("max_pending_timetoken"))
    )
    return current.join(pending, ["reference_name", "channel"], "left").select(
        "reference_name",
        "channel",
        "last_timetoken",
        F.coalesce("n_pending", F.lit(0)).cast("bigint").alias("n_pending"),
        "max_pending_timetoken",
    )


def merge_positions(current: DataFrame, subscriptions: DataFrame, log: DataFrame) -> DataFrame:
    """The offset table after consuming ``log``: one row per committed or subscribed key.

    ``last_timetoken`` is the greater of the committed value and the newest
    stored message of the channel; ``updated`` marks keys whose value changes
    (a key without a committed value counts as changed once it has one).
    """
    newest = log.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.max("timetoken").alias("__newest"))
    keys = current.select("reference_name", "channel", F.col("last_timetoken").alias("__committed")).join(
        subscriptions.select("reference_name", "channel").distinct(), ["reference_name", "channel"], "full"
    )
    merged = keys.join(newest, "channel", "left").withColumn(
        "last_timetoken", F.greatest("__committed", "__newest")
    )
    updated = F.col("last_timetoken").isNotNull() & (
        F.col("__committed").isNull() | (F.col("last_timetoken") != F.col("__committed"))
    )
    return merged.select("reference_name", "channel", "last_timetoken", updated.alias("updated"))


def new_commits(offsets: DataFrame, merged: DataFrame, committed_at=None) -> DataFrame:
    """Commit rows for the keys ``merge_positions`` marks as updated.

    They are stamped now, or with the newest stored stamp if that lies ahead, so that
    they become the current commits of their keys.
    Commit ids continue after the largest stored one and stay unique without a
    global sort (``monotonically_increasing_id`` is unique per row).
    """
    base = offsets.agg(F.coalesce(F.max("commit_id"), F.lit(0))).scalar()
    newest = offsets.agg(F.max("committed_at")).scalar()
    stamp = F.greatest(F.current_timestamp(), newest) if committed_at is None else F.lit(committed_at).cast("timestamp")
    rows = merged.where("updated").select(
        (base + F.lit(1) + F.monotonically_increasing_id()).alias("commit_id"),
        "reference_name",
        "channel",
        "last_timetoken",
        stamp.alias("committed_at"),
    )
    return rows.select([F.col(f.name).cast(f.dataType) for f in OFFSETS.fields])


def append_commits(commits: DataFrame, path: str) -> None:
    """Append commit rows to the offset history (never rewriting earlier commits)."""
    commits.write.mode("append").parquet(path)


DELIVERED = "reference_name string, channel string, timetoken bigint, publisher string, payload string, subscription string"


def consume_cycle(log: DataFrame, history: str, delivered: str) -> DataFrame:
    """Deliver to every source what lies beyond its positions, then commit how far it got.

    Positions are read from the commits stored at ``history``. The messages, tagged with
    their source, go to the new folder ``delivered``; only then are the new commits
    appended, so a cycle that breaks off delivers again rather than losing messages.
    Returns a row per new commit with the messages delivered. With nothing pending,
    nothing is written.
    """
    spark = log.sparkSession
    commits = spark.read.schema(OFFSETS).parquet(history)
    pending = resume_from_offsets(log, commits)
    if not pending.isEmpty():
        pending.write.parquet(delivered)
    reached = read_stored(spark, DELIVERED, delivered).groupBy("reference_name", "channel").agg(
        F.max("timetoken").alias("last_timetoken"), F.count(F.lit(1)).alias("n_delivered")
    )
    new = new_commits(commits, reached.withColumn("updated", F.lit(True)))
    if not new.isEmpty():
        append_commits(new, history)
    return reached
