"""Streaming jobs over a deployment's stored tables.

Each job runs a Structured Streaming query until all present input is consumed
(``availableNow``), then returns its sink read back as a batch DataFrame.
Checkpoints and sinks go to a fresh folder below the session's shared
checkpoint folder, so they survive executor loss and driver restarts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.groups import subscribe_groups
from ..streaming.backfill import arrange_log, backfill
from ..streaming.connector import read_sink, run_connector
from ..schema import ENVELOPE_COLUMNS
from ..session import work_dir
from ..sources.log import read_messages, read_table, subscribe, table_path
from ..streaming.delivery import deliver_in_order, read_delivered, read_late
from ..streaming.devices import read_device_status, start_device_status
from ..streaming.ingest import land, read_landed, start_landing
from ..streaming.telemetry import read_telemetry_hourly, start_telemetry_hourly
from ..streaming.windows import (
    await_query,
    read_latest_snapshot,
    start_minute_counts,
)

LOG_FILE = "channel_log.parquet"


def _log_stream(spark: SparkSession, tables_dir: str, channels=None) -> DataFrame:
    return subscribe(spark, tables_dir, channels, "earliest", streaming=True, file_name=LOG_FILE)


def subscribe_stream(
    spark: SparkSession, tables_dir: str, channels: str = "fleet/telemetry,chat/lobby,007,,"
) -> DataFrame:
    """Stream the log's envelopes of a channel set from the earliest message into an
    append-only Parquet sink with a checkpoint; return the sink's rows."""
    run = work_dir(spark, "subscribe")
    query = start_landing(_log_stream(spark, tables_dir, channels), f"{run}/sink", f"{run}/checkpoint", "subscribe")
    await_query(query)
    return read_landed(spark, f"{run}/sink")


def land_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every stored message as envelopes partitioned by channel; read the folder back."""
    run = work_dir(spark, "land")
    log = read_table(spark, tables_dir, "channel_log").select(*ENVELOPE_COLUMNS)
    land(log, f"{run}/landed")
    return read_landed(spark, f"{run}/landed")


def channel_groups(
    spark: SparkSession, tables_dir: str, groups: Iterable[str] = ("fleet-eu", "chat-rooms", "no-such-group")
) -> DataFrame:
    """Stream the messages of named channel groups (stream-static join to membership)."""
    run = work_dir(spark, "groups")
    members = read_table(spark, tables_dir, "group_members")
    stream = subscribe_groups(_log_stream(spark, tables_dir), members, groups)
    query = start_landing(stream, f"{run}/sink", f"{run}/checkpoint", "groups")
    await_query(query)
    return read_landed(spark, f"{run}/sink")


def channel_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-channel one-minute counts kept complete by a stream; the final snapshot."""
    run = work_dir(spark, "minutes")
    await_query(start_minute_counts(_log_stream(spark, tables_dir), f"{run}/snapshots", f"{run}/checkpoint"))
    return read_latest_snapshot(spark, f"{run}/snapshots").select(
        "channel", "window_start", "window_end", "n_messages"
    )


def device_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest telemetry reading, kept by a stream over the log."""
    run = work_dir(spark, "devices")
    await_query(start_device_status(_log_stream(spark, tables_dir), f"{run}/devices", f"{run}/checkpoint"))
    return read_device_status(spark, f"{run}/devices")


def telemetry_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperatures and battery levels of each device, kept by a stream over the log."""
    run = work_dir(spark, "telemetry")
    await_query(start_telemetry_hourly(_log_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint"))
    return read_telemetry_hourly(spark, f"{run}/table")


def ordered_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the whole log in order on each channel; late messages follow without a position."""
    run = work_dir(spark, "delivery")
    stream = read_messages(spark, tables_dir, streaming=True, file_name=LOG_FILE)
    deliver_in_order(stream, f"{run}/messages", f"{run}/checkpoint", ended=True)
    late = read_late(spark, f"{run}/messages").select(*ENVELOPE_COLUMNS, F.lit(None).cast("bigint").alias("position"))
    return read_delivered(spark, f"{run}/messages").unionByName(late)


ORDERED_DELIVERY_SQL = """
WITH log AS (
    SELECT *, epoch_us(received_at) <= timetoken // 10 + 600000000 AS on_time FROM channel_log
), delivered AS (
    SELECT channel, timetoken, publisher, payload, subscription,
           rank() OVER (PARTITION BY channel ORDER BY timetoken) AS position
    FROM log WHERE on_time
)
SELECT * FROM delivered
UNION ALL
SELECT channel, timetoken, publisher, payload, subscription, NULL FROM log WHERE NOT on_time
"""


# Options of a plain source: linear reconnection, five attempts, no proxy.
BASE_CONNECTOR_OPTIONS = {
    "referenceName": "Source1",
    "subscriber-key": "subscriber_key",
    "reconnection-policy": "linear",
    "max-reconnect-attempts": "5",
    "connection-timeout": "5",
    "subscribe-timeout": "310",
    "secure": "true",
    "use-proxy": "false",
}


def fetch_log_channels(spark: SparkSession, fetch_log: str) -> str:
    """Comma list of every channel present in a fetch log, names as stored."""
    names = spark.read.parquet(fetch_log).select("channel").where("channel IS NOT NULL").distinct()
    return ",".join(sorted(r.channel for r in names.collect()))


def connector_options(spark: SparkSession, fetch_log: str, start: str = "earliest") -> dict[str, str]:
    """The base option set reading every channel of a fetch log from ``start``."""
    return {**BASE_CONNECTOR_OPTIONS, "channels": fetch_log_channels(spark, fetch_log), "path": fetch_log, "start": start}


def connector_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the stored fetch records through the channel connector from the earliest
    position; records without a timetoken go to quarantine. Returns the landed envelopes."""
    fetch_log = table_path(tables_dir, "transport_fetches")
    run = work_dir(spark, "connector")
    run_connector(spark, connector_options(spark, fetch_log), f"{run}/sink", f"{run}/quarantine", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/sink")


def connector_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored message log through the connector, on every channel that a comma
    list can name; busy channels are read in several ranges at once."""
    run = work_dir(spark, "backfill")
    log = read_table(spark, tables_dir, "channel_log").where("channel != '' AND NOT contains(channel, ',')")
    arrange_log(log, f"{run}/log")
    options = connector_options(spark, f"{run}/log")
    backfill(spark, options, f"{run}/sink", f"{run}/quarantine", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/sink")


CONNECTOR_BACKFILL_SQL = """
SELECT channel, timetoken, publisher, payload, subscription FROM channel_log
WHERE channel <> '' AND NOT contains(channel, ',')
"""


# SQL restatement of the flagship selection, for tests.
SUBSCRIBE_STREAM_SQL = (
    "SELECT channel, timetoken, publisher, payload, subscription FROM channel_log "
    "WHERE channel IN ('fleet/telemetry', 'chat/lobby', '007')"
)
