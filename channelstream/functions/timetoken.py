"""Timetokens and time.

A timetoken counts 100 ns ticks since 1970-01-01 00:00:00 UTC. Its value
exceeds 2**53, so it must never pass through a floating-point value: every
conversion here is integer arithmetic (``div``), which keeps the expressions
inside whole-stage code generation and exact.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Timetoken ticks per microsecond (one tick is 100 ns).
TICKS_PER_MICRO = 10

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_micros(timetoken: str | Column = "timetoken") -> Column:
    """Microseconds since the epoch; the sub-microsecond digit is dropped, never rounded."""
    return F.call_function("div", _col(timetoken), F.lit(TICKS_PER_MICRO))


def event_time(timetoken: str | Column = "timetoken") -> Column:
    """The UTC instant a timetoken stands for, as a Spark ``TIMESTAMP``.

    The result is an instant, so it does not depend on the session time zone.
    """
    return F.timestamp_micros(event_micros(timetoken))


def with_event_time(df: DataFrame, timetoken: str = "timetoken", out: str = "event_time") -> DataFrame:
    """Add ``event_time`` and keep ``timetoken``: a Spark timestamp drops the last digit."""
    return df.withColumn(out, event_time(timetoken))


def timestamp_micros_of(ts: str | Column, ntz: bool = False) -> Column:
    """Microseconds since the epoch of a timestamp column.

    ``TIMESTAMP_NTZ`` values carry no zone; they are read as UTC wall-clock time
    (``unix_micros`` rejects them, so the difference to the NTZ epoch is used).
    """
    c = _col(ts)
    if ntz:
        return F.timestamp_diff("MICROSECOND", F.lit(datetime(1970, 1, 1)).cast(TimestampNTZType()), c)
    return F.unix_micros(c)


def to_timetoken(ts: str | Column, ntz: bool = False) -> Column:
    """The timetoken of an instant: microseconds since the epoch times ten."""
    return timestamp_micros_of(ts, ntz) * F.lit(TICKS_PER_MICRO)


def with_timetoken(df: DataFrame, ts: str, out: str) -> DataFrame:
    """Add the timetoken of column ``ts``, reading ``TIMESTAMP_NTZ`` input as UTC."""
    ntz = isinstance(df.schema[ts].dataType, TimestampNTZType)
    return df.withColumn(out, to_timetoken(ts, ntz=ntz))


def timetoken_of(moment: datetime | str) -> int:
    """Driver-side conversion of a time bound to a timetoken, exactly.

    A naive ``datetime`` or an ISO string without an offset is taken as UTC.
    Used to turn time ranges into timetoken predicates that reach the scan.
    """
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return ((moment - _EPOCH) // timedelta(microseconds=1)) * TICKS_PER_MICRO
