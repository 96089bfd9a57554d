"""Channel lists.

A source names its channels as one comma-separated text. Splitting follows the
rules of a Java ``String.split(",")``: trailing empty items vanish; nothing is
trimmed or case-folded. Beyond that, other empty items are dropped as well,
repeats collapse to their first occurrence, and an empty result is an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


class EmptyChannelSet(ValueError):
    """Raised when a channel list selects no channel at all."""


def parse_channel_list(channels: str | Iterable[str]) -> list[str]:
    """The distinct channels of a comma list (or of a Python list), in first-occurrence order."""
    items = channels.split(",") if isinstance(channels, str) else list(channels)
    kept: list[str] = []
    seen: set[str] = set()
    for item in items:
        if item is None or item == "" or item in seen:
            continue
        seen.add(item)
        kept.append(item)
    if not kept:
        raise EmptyChannelSet(f"channel list {channels!r} names no channel")
    return kept


def channel_set(channels: str | Column) -> Column:
    """Column form of ``parse_channel_list``: an array of kept distinct items.

    ``array_distinct`` keeps first occurrences in order, so the array index is the
    channel's position in the list. A null or empty list gives an empty array
    (null for null input); nothing is raised per row.
    """
    text = F.col(channels) if isinstance(channels, str) else channels
    return F.array_distinct(F.filter(F.split(text, ",", -1), lambda item: item != F.lit("")))
