"""Backfill: read a stored message log through the channel connector.

The log is first arranged by channel and timetoken, so that a range of a channel's
messages lies in few row groups. Channels are counted, busy ones are cut into ranges of about
equal size, and the connector reads the ranges in parallel, quiet channels many at once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.channels import parse_channel_list
from ..schema import ENVELOPE_COLUMNS
from .connector import run_connector

# Messages that one request reads at most, about. Smaller logs are still read in so many
# ranges; a channel with more than its share of the log is cut.
RANGE_MESSAGES = 1_000_000
LEAST_RANGES = 32

# Percentiles that are estimated for each channel, so many ranges at most.
PERCENTILES = 1_000

# Stored bytes of a row group in an arranged log.
GROUP_BYTES = 16 << 20


def arrange_log(log: DataFrame, path: str) -> None:
    """Store a log's envelopes ordered by channel and timetoken; a busy channel fills several files."""
    order = ["channel", "timetoken"]
    ranged = log.select(*ENVELOPE_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.write.option("parquet.block.size", GROUP_BYTES).parquet(path)


def channel_sizes(log: DataFrame, channels: list[str]) -> dict[str, tuple[int, int]]:
    """Number of messages and newest timetoken of each listed channel that has messages, in order."""
    wanted = log.sparkSession.createDataFrame([(c,) for c in channels], "channel string").distinct()
    found = log.groupBy("channel").agg(F.count("*").alias("n"), F.max("timetoken").alias("newest")).join(wanted, "channel")
    return {r.channel: (r.n, r.newest) for r in sorted(found.select("channel", "n", "newest").collect())}


def _largest_range(sizes: Mapping[str, tuple[int, int]]) -> float:
    return min(RANGE_MESSAGES, sum(n for n, _ in sizes.values()) / LEAST_RANGES)


def channel_ranges(
    log: DataFrame, channels: list[str], sizes: Mapping[str, tuple[int, int]] | None = None
) -> dict[str, list[int]]:
    """Where each channel's ranges end: cuts between about equal numbers of messages, then its newest timetoken.

    Cuts are estimated for busy channels only. There are few of them, however many channels the log has.
    """
    sizes = channel_sizes(log, channels) if sizes is None else sizes
    largest = _largest_range(sizes)
    ranges = {channel: [newest] for channel, (_, newest) in sizes.items()}
    shares = [i / PERCENTILES for i in range(1, PERCENTILES)]
    busy = log.where(F.col("channel").isin([c for c, (n, _) in sizes.items() if n > largest])).groupBy("channel")
    for r in busy.agg(F.percentile_approx("timetoken", shares, 10 * PERCENTILES).alias("cuts")).toLocalIterator():
        n, newest = sizes[r.channel]
        step = max(int(PERCENTILES * largest / n), 1)
        ranges[r.channel] = [*sorted({t for t in r.cuts[step - 1 :: step] if t < newest}), newest]
    return ranges


def backfill(
    spark: SparkSession, options: Mapping[str, Any], sink: str, quarantine: str, checkpoint: str
) -> StreamingQuery:
    """Consume the message log at the option ``path`` up to each channel's newest message; call again to resume.

    A range holds all messages of its timetokens, so none is lost or repeated where two
    meet. A message that is stored later with an older timetoken than its channel had
    reached is not read.
    """
    log = spark.read.parquet(options["path"])
    channels = parse_channel_list(options["channels"])
    sizes = channel_sizes(log, channels)
    ranges, largest = channel_ranges(log, channels, sizes), _largest_range(sizes)
    through = {
        **options, "transport": "channelstream.sources.transport:MessageLogTransport", "ranges": json.dumps(ranges),
        "shares": json.dumps([round(n / largest, 6) for n, _ in sizes.values()]),
    }
    return run_connector(spark, through, sink, quarantine, checkpoint, retries=False)
