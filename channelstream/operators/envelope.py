"""Envelope projection and selection.

``to_envelope`` maps any message-shaped input to the fixed five-column record.
``select_channels``, ``start_after`` and ``time_range`` are plain predicates on
``channel`` and ``timetoken``; applied to a Parquet scan they reach it as pushed
filters (and prune ``channel`` partitions of a landed folder).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.channels import parse_channel_list
from ..functions.timetoken import timetoken_of
from ..schema import ENVELOPE, ENVELOPE_COLUMNS

MISSING_TIMETOKEN = "channelstream: a message has no timetoken; the envelope requires one"


def require_timetoken(timetoken: Column) -> Column:
    """The timetoken, failing the job on the first null."""
    return F.coalesce(timetoken, F.raise_error(F.lit(MISSING_TIMETOKEN)).cast("bigint"))


def to_envelope(df: DataFrame, **column_map: str) -> DataFrame:
    """One five-column envelope per input row, values untouched.

    ``column_map`` renames sources (``to_envelope(df, channel="topic")``). Extra
    columns are dropped; an absent nullable column becomes null; a null
    ``timetoken`` fails the job.
    """
    present = set(df.columns)
    cols = []
    for field in ENVELOPE.fields:
        source = column_map.get(field.name, field.name)
        if source in present:
            value = F.col(source).cast(field.dataType)
        elif field.nullable:
            value = F.lit(None).cast(field.dataType)
        else:
            raise ValueError(f"input has no column {source!r} for the required {field.name!r}")
        if field.name == "timetoken":
            value = require_timetoken(value)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def envelope_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Envelopes of the rows matching a timetoken ``predicate``, with the filter at the scan.

    The predicate is applied to the stored columns first (where it is pushed to
    the Parquet reader), keeping rows without a timetoken so the envelope's
    check still fails the job on them; it is applied exactly once more after.
    """
    return to_envelope(df.where(predicate | F.col("timetoken").isNull())).where(predicate)


def envelope_columns(df: DataFrame) -> DataFrame:
    """Reselect the envelope columns in record order, as they are."""
    return df.select(*ENVELOPE_COLUMNS)


def channel_filter(channels: str | Iterable[str]) -> Column:
    """Predicate: the message's channel is a member of the list (exactly; null never matches)."""
    return F.col("channel").isin(parse_channel_list(channels))


def select_channels(df: DataFrame, channels: str | Iterable[str]) -> DataFrame:
    """Messages of a channel set given as a comma list or a Python list, fanned in."""
    return df.where(channel_filter(channels))


def after_filter(timetoken: int) -> Column:
    """Predicate: originated strictly after ``timetoken`` (64-bit integer compare)."""
    return F.col("timetoken") > F.lit(int(timetoken))


def start_after(df: DataFrame, timetoken: int) -> DataFrame:
    """Messages originated strictly after ``timetoken``."""
    return df.where(after_filter(timetoken))


def range_filter(start: datetime | str, end: datetime | str) -> Column:
    """Predicate: originated in ``[start, end)`` UTC, as timetoken bounds.

    ``timetoken div 10 >= m`` is the same as ``timetoken >= 10 * m`` for integers.
    """
    low, high = timetoken_of(start), timetoken_of(end)
    return (F.col("timetoken") >= F.lit(low)) & (F.col("timetoken") < F.lit(high))


def time_range(df: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Messages originated in ``[start, end)`` UTC.

    The bounds are turned into timetokens on the driver, so the predicate is on
    the stored column and reaches the scan (a filter on a derived time would not).
    """
    return df.where(range_filter(start, end))
