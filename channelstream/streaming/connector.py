"""Running the channel connector into a sink with a quarantine table.

Each micro-batch of connector records is split: records with a timetoken land
as envelopes, records without one go to the quarantine table with their
``fetch_id`` and ``seq``. Both writes of batch ``n`` go to folders named after the
checkpoint's query and ``n`` and overwrite them, so a batch replayed after a
failure rewrites exactly the same rows: each record is landed once over any number
of restarts, and a new checkpoint never touches what another one has landed.

Retries that arrive after their first attempt was consumed add only what is new
(``streaming.retries``).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schema import ENVELOPE_COLUMNS, FETCHES
from ..session import read_stored
from ..sources.connector import open_connector
from ..sources.journal import FileJournal
from ..sources.transport import FetchLogTransport
from .retries import each_record_once
from .windows import await_query

QUERY, BATCH = "query", "batch"

# The property in which Spark names the running streaming query.
QUERY_ID = "sql.streaming.queryId"


def _split_batch(sink: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID)  # stays with the checkpoint
        folder = f"{QUERY}={query}/{BATCH}={batch_id}"
        batch = batch.drop("attempt").persist()
        try:
            batch.where(F.col("timetoken").isNotNull()).select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(
                f"{sink}/{folder}"
            )
            batch.where(F.col("timetoken").isNull()).write.mode("overwrite").parquet(
                f"{quarantine}/{folder}"
            )
        finally:
            batch.unpersist()

    return write


def start_connector_ingest(
    records: DataFrame, sink: str, quarantine: str, checkpoint: str, query_name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming query that lands connector records and quarantines malformed ones."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_split_batch(sink, quarantine))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _enter_new_files(spark: SparkSession, options: Mapping[str, Any], journal: str) -> None:
    """Write the fetch log's new files into the journal; Spark finds the newest timetokens that they hold."""
    entries = FileJournal(journal)
    stored = spark.read.schema(FETCHES).parquet(options["path"])
    new = entries.unseen(FetchLogTransport(options["path"], {**options, "journal": journal}).files())
    if new:
        name = F.regexp_extract(F.url_decode("_metadata.file_name"), "[^/]*$", 0)
        names = spark.createDataFrame([(f.rsplit("/", 1)[-1],) for f in new], "name string")
        rows = stored.select("channel", "timetoken", name.alias("name")).join(names, "name", "left_semi")
        newest = rows.where("timetoken IS NOT NULL AND channel IS NOT NULL").groupBy("channel").agg(F.max("timetoken").alias("newest"))
        entries.append(new, {r.channel: r.newest for r in newest.collect()})


def run_connector(
    spark: SparkSession, options: Mapping[str, Any], sink: str, quarantine: str, checkpoint: str,
    cipher_key: str | None = None, retries: bool = True,
) -> StreamingQuery:
    """Consume everything the connector currently offers, then stop; call again to resume.

    ``retries`` tells whether the source may hand out records of one fetch several times.
    """
    options = dict(options)
    if "transport" not in options:
        options["journal"] = f"{checkpoint}/journal"
        _enter_new_files(spark, options, options["journal"])
    records = open_connector(spark, options, cipher_key=cipher_key)
    records = each_record_once(records) if retries else records
    return await_query(start_connector_ingest(records, sink, quarantine, checkpoint, options.get("referenceName")))


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Envelopes landed by ``run_connector`` (empty when nothing has landed yet)."""
    schema = "channel string, timetoken bigint, publisher string, payload string, subscription string"
    return read_stored(spark, schema, sink).select(*ENVELOPE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Records set aside for lack of a timetoken."""
    schema = (
        "channel string, timetoken bigint, publisher string, payload string, subscription string, "
        "fetch_id bigint, seq int"
    )
    return read_stored(spark, schema, quarantine).select("fetch_id", "seq", *ENVELOPE_COLUMNS)
