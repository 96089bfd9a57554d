"""Raw connector fetch records.

A fetch reads one channel for one source and may be attempted several times;
a failed attempt returns a prefix of the records, and the fetch's highest
attempt is the one delivered. The same (fetch_id, seq) is the same message in
every attempt. These operators work on a table of such records in batch; the
streaming connector applies the same rules as it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import ENVELOPE_COLUMNS

DELIVERED_CTE = """
delivered AS (
  SELECT t.* FROM transport_fetches t
  JOIN (SELECT fetch_id, max(attempt) AS a FROM transport_fetches GROUP BY fetch_id) m
    ON t.fetch_id = m.fetch_id AND t.attempt = m.a)
"""

CONNECTOR_STREAM_SQL = (
    "WITH " + DELIVERED_CTE + "SELECT channel, timetoken, publisher, payload, subscription FROM delivered "
    "WHERE timetoken IS NOT NULL"
)


def delivered_records(fetches: DataFrame) -> DataFrame:
    """Records of each fetch's highest attempt; lower attempts contribute nothing.

    The per-fetch maximum is an aggregate over the small fetch key, and the
    records semi-join to it on (fetch_id, attempt).
    """
    top = fetches.groupBy("fetch_id").agg(F.max("attempt").alias("attempt"))
    return fetches.join(top, ["fetch_id", "attempt"], "left_semi")


def last_attempts(records: DataFrame) -> DataFrame:
    """The same of a source that is costly to read twice: one shuffle, by fetch.

    A fetch is one answer of the service, so no fetch holds more than a task can.
    """
    top = F.max("attempt").over(Window.partitionBy("fetch_id"))
    return records.withColumn("__top", top).where("attempt <=> __top").drop("__top")


def delivered_envelopes(fetches: DataFrame) -> DataFrame:
    """Envelopes of delivered records that carry a timetoken."""
    return delivered_records(fetches).where(F.col("timetoken").isNotNull()).select(*ENVELOPE_COLUMNS)


def quarantined_records(fetches: DataFrame) -> DataFrame:
    """Delivered records without a timetoken, the ones a connector sets aside."""
    return delivered_records(fetches).where(F.col("timetoken").isNull())


QUARANTINE_REPORT_SQL = """
WITH f AS (SELECT reference_name, fetch_id, max(attempt) AS top, count(DISTINCT attempt) AS n_attempts
           FROM transport_fetches GROUP BY ALL)
SELECT t.reference_name, count(DISTINCT t.fetch_id) AS n_fetches,
       count(DISTINCT CASE WHEN f.n_attempts > 1 THEN t.fetch_id END) AS n_retried,
       count(*) FILTER (WHERE t.attempt = f.top AND t.timetoken IS NOT NULL) AS n_delivered,
       count(*) FILTER (WHERE t.attempt = f.top AND t.timetoken IS NULL) AS n_quarantined,
       count(*) FILTER (WHERE t.attempt < f.top) AS n_resent
FROM transport_fetches t JOIN f ON t.fetch_id = f.fetch_id AND t.reference_name = f.reference_name
GROUP BY t.reference_name
"""


def quarantine_report(fetches: DataFrame) -> DataFrame:
    """Per source: fetches, retried fetches, delivered, quarantined and resent records.

    Three aggregation levels (fetch attempt, fetch, source), each reducing the
    data before it moves; no record-level join.
    """
    per_attempt = fetches.groupBy("reference_name", "fetch_id", "attempt").agg(
        F.count(F.lit(1)).alias("__rows"), F.count("timetoken").alias("__with_token")
    )
    per_fetch = per_attempt.groupBy("reference_name", "fetch_id").agg(
        F.count(F.lit(1)).alias("__attempts"),
        F.sum("__rows").alias("__all"),
        F.max_by(F.struct("__rows", "__with_token"), F.col("attempt")).alias("__top"),
    )
    return per_fetch.groupBy("reference_name").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("__attempts") > 1, 1)).alias("n_retried"),
        F.sum("__top.__with_token").cast("bigint").alias("n_delivered"),
        F.sum(F.col("__top.__rows") - F.col("__top.__with_token")).cast("bigint").alias("n_quarantined"),
        F.sum(F.col("__all") - F.col("__top.__rows")).cast("bigint").alias("n_resent"),
    )
