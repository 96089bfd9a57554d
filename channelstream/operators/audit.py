"""Audit of a landed copy against the message log it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timetoken import event_time


def audit_copy(log: DataFrame, copy: DataFrame) -> DataFrame:
    """Per channel and UTC day of origination with a difference: ``channel, day, n_missing, n_surplus``.

    A message that the log holds more often than the copy is missing so many times, and
    surplus the other way round; one that was changed is both. Nulls equal nulls. Both
    sides are summed up before they meet, and payloads are compared by their SHA-256
    digest, so that neither copies nor long texts are moved.
    """
    content = ["channel", "timetoken", "publisher", "subscription", F.sha2(F.col("payload").cast("binary"), 256).alias("digest")]
    sides = log.select(*content, F.lit(1).alias("held")).unionAll(copy.select(*content, F.lit(-1).alias("held")))
    surplus = F.sum("held")
    differing = sides.groupBy("channel", "timetoken", "publisher", "subscription", "digest").agg(surplus.alias("more")).where("more != 0")
    return differing.groupBy("channel", F.to_date(event_time("timetoken")).alias("day")).agg(
        F.sum(F.greatest("more", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_surplus")
    )
