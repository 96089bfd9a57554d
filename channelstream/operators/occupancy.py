"""How full channels are, from their presence messages.

A presence message tells how many subscribers a channel has from then on. Each one closes
the stretch that its predecessor began; a stretch is cut at midnight, and a day is
summed up from its pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timetoken import event_micros
from .ordered import prefix_aggregate
from .payloads import presence

_DAY = 86_400_000_000


def _day_of(micros):
    return F.call_function("div", micros - F.pmod(micros, F.lit(_DAY)), F.lit(_DAY))


def channel_occupancy(messages: DataFrame) -> DataFrame:
    """Per channel and UTC day: ``peak`` and time-weighted ``mean_occupancy``.

    Days run from a channel's first presence message to its last, those without any
    included. The first day counts from the first message; every day ends at midnight.
    Of messages with one timetoken the fullest holds. A null channel is one of its own.
    """
    moments = presence(messages).groupBy("channel", "timetoken").agg(F.max("occupancy").alias("occupancy"))
    moment = F.struct("timetoken", "occupancy")
    closed = prefix_aggregate(moments, ["channel"], "timetoken", moment, "max", "since").where("since IS NOT NULL")
    closed = closed.select("channel", "since", event_micros("timetoken").alias("until"))
    last = moments.groupBy("channel").agg(F.max(moment).alias("since"))
    midnight = (_day_of(event_micros("since.timetoken")) + 1) * F.lit(_DAY)
    stretches = closed.unionByName(last.select("channel", "since", midnight.alias("until"))).select(
        "channel", "until", F.col("since.occupancy").alias("occupancy"), event_micros("since.timetoken").alias("start")
    )
    # A stretch belongs to the day it begins in, even if it takes no time, and to all that it reaches into.
    first, final = _day_of(F.col("start")), _day_of(F.col("until") - 1)
    pieces = stretches.select("*", F.explode(F.sequence(first, F.greatest(first, final))).alias("number"))
    held = F.least("until", (F.col("number") + 1) * F.lit(_DAY)) - F.greatest("start", F.col("number") * F.lit(_DAY))
    return (
        pieces.select("channel", F.date_from_unix_date(F.col("number").cast("int")).alias("day"), "occupancy", held.alias("held"))
        .groupBy("channel", "day")
        .agg(
            F.max("occupancy").alias("peak"),
            (F.sum(F.col("occupancy").cast("double") * F.col("held")) / F.sum("held")).alias("mean_occupancy"),
        )
    )
