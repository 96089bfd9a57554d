"""Batch jobs over a deployment's stored tables.

Each job takes a session and the folder holding the stored tables
(``channel_log``, ``group_members``, ``source_configs``, ``source_offsets``,
``transport_fetches``) and returns a lazy DataFrame; nothing runs until the
caller acts on it, except in ``commit_offsets``, which writes. Parameters default to a typical operator's request and can
be overridden.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cipher import encrypt_payloads
from ..functions.timetoken import event_time, with_timetoken
from ..operators import activity, configs, consumption, faults, fetches, groups, lineage, monitoring, occupancy, offsets, payloads
from ..operators.envelope import after_filter, envelope_where, range_filter, select_channels, to_envelope
from ..schema import ENVELOPE_COLUMNS, OFFSETS
from ..session import read_stored, work_dir
from ..sources.log import read_table, subscribe, table_path


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_log")


# ---------------------------------------------------------------- envelopes and selection


def envelope_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message as a five-column envelope; a missing timetoken fails the job."""
    return to_envelope(_log(spark, tables_dir))


def select_channels_job(
    spark: SparkSession, tables_dir: str, channels: str = "fleet/telemetry,007,fleet/telemetry, chat/lobby,,"
) -> DataFrame:
    """Messages of a comma-listed channel set (exact names, no trimming)."""
    return to_envelope(select_channels(_log(spark, tables_dir), channels))


def start_after_job(spark: SparkSession, tables_dir: str, timetoken: int = 17740000000000000) -> DataFrame:
    """Messages originated strictly after a timetoken."""
    return envelope_where(_log(spark, tables_dir), after_filter(timetoken))


def time_range_select(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-18 14:00:00", end: str = "2026-03-18 14:10:00"
) -> DataFrame:
    """Messages originated in a UTC interval ``[start, end)`` given as times."""
    return envelope_where(_log(spark, tables_dir), range_filter(start, end))


def subscribe_batch(
    spark: SparkSession,
    tables_dir: str,
    channels: Iterable[str] = ("fleet/telemetry", "Chat/Lobby", "chat/lobby ", ""),
    start: int = 17740000000000000,
) -> DataFrame:
    """Stored messages of listed channels after a start timetoken, read in batch."""
    return subscribe(spark, table_path(tables_dir, "channel_log"), list(channels), start, streaming=False)


def timetoken_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's timetoken with its UTC origination time."""
    return _log(spark, tables_dir).select("timetoken", event_time("timetoken").alias("event_time"))


def to_timetoken_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival stamp with the timetoken of that instant."""
    log = _log(spark, tables_dir).select("received_at")
    return with_timetoken(log, "received_at", "received_timetoken")


def encrypt_payloads_job(spark: SparkSession, tables_dir: str, key: str = "k1") -> DataFrame:
    """Stored envelopes with payloads encrypted under ``key``."""
    return encrypt_payloads(_log(spark, tables_dir).select(*ENVELOPE_COLUMNS), key)


# ---------------------------------------------------------------- activity reports


def distinct_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_publishers(_log(spark, tables_dir))


def distinct_publishers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.distinct_publishers_approx(_log(spark, tables_dir))


def heavy_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.heavy_publishers(_log(spark, tables_dir))


def latest_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.latest_per_channel(_log(spark, tables_dir))


def top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_channels(_log(spark, tables_dir))


def payload_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.payload_kinds(_log(spark, tables_dir))


def payload_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.payload_sizes(_log(spark, tables_dir))


def publisher_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.publisher_channels(_log(spark, tables_dir))


def channel_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.channel_order(_log(spark, tables_dir))


def channel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.channel_gaps(_log(spark, tables_dir))


def publisher_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.publisher_sessions(_log(spark, tables_dir))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.delivery_latency(_log(spark, tables_dir))


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.latency_percentiles(_log(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_messages(_log(spark, tables_dir))


def hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_rollup(_log(spark, tables_dir))


def daily_channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_channel_activity(_log(spark, tables_dir))


def sliding_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return activity.sliding_channel_counts(log.withColumn("event_time", event_time("timetoken")))


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.dedupe_redeliveries(_log(spark, tables_dir))


def source_lineage(spark: SparkSession, tables_dir: str, reference_name: str = "Source1") -> DataFrame:
    """Per channel read by the named source: messages and timetoken range."""
    return lineage.lineage(_log(spark, tables_dir), reference_name)


# ---------------------------------------------------------------- channel groups


def subscription_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.subscription_check(_log(spark, tables_dir), read_table(spark, tables_dir, "group_members"))


def group_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.group_lineage(_log(spark, tables_dir), read_table(spark, tables_dir, "group_members"))


# ---------------------------------------------------------------- configured sources


def validate_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failing option of each stored configuration."""
    return configs.validate_configs(read_table(spark, tables_dir, "source_configs"))


def config_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return configs.config_channels(read_table(spark, tables_dir, "source_configs"))


def fleet_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid source's messages over the shared log, tagged with the source."""
    sources = configs.valid_sources(read_table(spark, tables_dir, "source_configs"))
    return configs.fleet_subscribe(to_envelope(_log(spark, tables_dir)), sources)


def fleet_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = configs.valid_sources(read_table(spark, tables_dir, "source_configs"))
    return lineage.fleet_lineage(_log(spark, tables_dir), sources)


# ---------------------------------------------------------------- offsets


def latest_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.latest_offsets(read_table(spark, tables_dir, "source_offsets"))


def resume_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.resume_from_offsets(_log(spark, tables_dir), read_table(spark, tables_dir, "source_offsets"))


def offset_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.offset_backlog(_log(spark, tables_dir), read_table(spark, tables_dir, "source_offsets"))


COMMIT_OFFSETS_SQL = (
    "WITH "
    + configs.CONFIG_FAILURES_CTE
    + ","
    + offsets.CURRENT_OFFSETS_CTE
    + """,
subs AS (SELECT DISTINCT reference_name, channel FROM valid_sources),
keys AS (SELECT coalesce(c.reference_name, s.reference_name) AS reference_name,
                coalesce(c.channel, s.channel) AS channel, c.last_timetoken AS committed
         FROM current_offsets c FULL JOIN subs s ON c.reference_name = s.reference_name AND c.channel = s.channel),
newest AS (SELECT channel, max(timetoken) AS m FROM channel_log WHERE channel IS NOT NULL GROUP BY channel),
merged AS (SELECT k.reference_name, k.channel, k.committed,
                  CASE WHEN k.committed IS NULL THEN n.m WHEN n.m IS NULL THEN k.committed
                       ELSE greatest(k.committed, n.m) END AS last_timetoken
           FROM keys k LEFT JOIN newest n ON k.channel = n.channel)
SELECT reference_name, channel, last_timetoken,
       last_timetoken IS NOT NULL AND (committed IS NULL OR last_timetoken <> committed) AS updated
FROM merged"""
)


def commit_offsets(spark: SparkSession, tables_dir: str, commits: str | None = None) -> DataFrame:
    """The offset table after consuming the log: advanced and newly subscribed positions.

    Changed positions are appended as commits to the folder ``commits`` (a new one by
    default), which continues the stored history: a second run on it commits nothing new.
    """
    run = work_dir(spark, "offsets")
    commits = commits or f"{run}/commits"
    history = read_table(spark, tables_dir, "source_offsets").unionByName(read_stored(spark, OFFSETS, commits))
    subscriptions = configs.valid_sources(read_table(spark, tables_dir, "source_configs"))
    merged = offsets.merge_positions(offsets.latest_offsets(history), subscriptions, _log(spark, tables_dir))
    merged.write.parquet(f"{run}/positions")
    merged = spark.read.schema(merged.schema).parquet(f"{run}/positions")
    offsets.append_commits(offsets.new_commits(history, merged), commits)
    return merged


# ---------------------------------------------------------------- monitoring


def publisher_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.publisher_first_seen(_log(spark, tables_dir))


def offset_lag_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.offset_lag_time(_log(spark, tables_dir), read_table(spark, tables_dir, "source_offsets"))


def consumption_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each source left the messages of each channel waiting."""
    return consumption.consumption_delay(_log(spark, tables_dir), read_table(spark, tables_dir, "source_offsets"))


def traffic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.traffic_spikes(_log(spark, tables_dir))


def channel_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.channel_throughput(_log(spark, tables_dir))


# ---------------------------------------------------------------- what payloads hold


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_fields(_log(spark, tables_dir))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.order_lines(_log(spark, tables_dir))


def device_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's faults, with their beginning and recovery."""
    return faults.device_faults(_log(spark, tables_dir))


def channel_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each channel was, day by day."""
    return occupancy.channel_occupancy(_log(spark, tables_dir))


# ---------------------------------------------------------------- connector fetch records


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetches.quarantine_report(read_table(spark, tables_dir, "transport_fetches"))


def delivered_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes the connector delivers from the stored fetch records, in batch."""
    return fetches.delivered_envelopes(read_table(spark, tables_dir, "transport_fetches"))


# SQL restatements of the simple selections, for tests.
ENVELOPE_PROJECTION_SQL = "SELECT channel, timetoken, publisher, payload, subscription FROM channel_log"
SELECT_CHANNELS_SQL = (
    "SELECT channel, timetoken, publisher, payload, subscription FROM channel_log "
    "WHERE channel IN ('fleet/telemetry', '007', ' chat/lobby')"
)
START_AFTER_SQL = (
    "SELECT channel, timetoken, publisher, payload, subscription FROM channel_log WHERE timetoken > 17740000000000000"
)
TIME_RANGE_SELECT_SQL = (
    "SELECT channel, timetoken, publisher, payload, subscription FROM channel_log "
    "WHERE timetoken >= 17738424000000000 AND timetoken < 17738430000000000"
)
SUBSCRIBE_BATCH_SQL = (
    "SELECT channel, timetoken, publisher, payload, subscription FROM channel_log "
    "WHERE channel IN ('fleet/telemetry', 'Chat/Lobby', 'chat/lobby ') AND timetoken > 17740000000000000"
)
TIMETOKEN_TIME_SQL = "SELECT timetoken, make_timestamp(timetoken // 10) AS event_time FROM channel_log"
TO_TIMETOKEN_SQL = "SELECT received_at, epoch_us(received_at) * 10 AS received_timetoken FROM channel_log"
