"""Durable landing and checkpointed ingest.

Landing writes envelopes as Parquet partitioned by channel, append-only. Channels are dealt to
a fixed number of directories (``sources.log.channel_directory``), and rows are gathered by
directory first, so quiet channels share a file and a busy one fills several. A landed folder
is valid input for ``subscribe``.

Ingest runs a Structured Streaming query from a message folder into a landed
folder. Spark's file source and file sink keep their progress in the
checkpoint and the sink's commit log, so a query stopped at any point (or an
executor lost mid-batch) resumes without losing or repeating a message, and a
restart with nothing new adds nothing. Checkpoints and sinks must live in a
folder shared by the cluster (see ``session.checkpoint_dir``).

Given a lineage table, ingest numbers its runs and stores that number with each landed
message, so what a run has read can be summed up exactly, whatever broke off before.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..functions.cipher import decrypt_payloads
from ..operators.lineage import lineage
from ..schema import ENVELOPE_COLUMNS
from ..session import read_stored
from ..sources.log import CHANNEL_KEY, SUBSCRIBE_READ, channel_directory, subscribe

STREAM_LOG = "_spark_metadata"

# The run that landed a message, where runs are recorded.
RUN = "landed_by_run"

RUN_LINEAGE = "run int, reference_name string, channel string, n_messages bigint, min_timetoken bigint, max_timetoken bigint"


class StreamSinkFolder(RuntimeError):
    """Raised when batch landing targets a folder owned by a streaming sink."""


def _with_key(df: DataFrame) -> DataFrame:
    run = [RUN] if RUN in df.columns else []
    keyed = df.select(*ENVELOPE_COLUMNS, *run, channel_directory(F.col("channel")).alias(CHANNEL_KEY))
    return keyed.hint("rebalance", CHANNEL_KEY)


def _is_stream_sink(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/{STREAM_LOG}").limit(1).count()
    except AnalysisException:
        return False
    return True


def land(df: DataFrame, path: str) -> None:
    """Append envelopes to a landed folder in batch; never overwrites.

    Refuses a folder written by a streaming sink: readers of such a folder only
    see files listed in its commit log, so batch-appended rows would be invisible.
    """
    if _is_stream_sink(df.sparkSession, path):
        raise StreamSinkFolder(f"{path} is written by a streaming query; land into it with ingest()")
    _with_key(df).write.mode("append").partitionBy(CHANNEL_KEY).parquet(path)


def read_landed(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """A landed folder's envelopes, in record order."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SUBSCRIBE_READ).parquet(path).select(*ENVELOPE_COLUMNS)


def start_landing(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a streaming query appending ``stream``'s envelopes to a landed folder."""
    writer = (
        _with_key(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(CHANNEL_KEY)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start(path)


@dataclass
class IngestRun:
    """Outcome of one ingest run: the query's id and rows landed in this run."""

    query_id: str
    run_id: str
    rows_landed: int


def ingest(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint: str,
    reference_name: str,
    channels: str | Iterable[str] | None = None,
    start: str | int = "earliest",
    cipher_key: str | None = None,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
    lineage_path: str | None = None,
) -> IngestRun:
    """Consume everything new at ``source_path`` into ``sink_path`` and stop.

    Call again with the same ``checkpoint`` to resume. With ``cipher_key`` the
    payloads are decrypted before landing, and an undecryptable payload fails the
    run (nothing of that batch is committed, so a fixed rerun lands it once).
    The query is named after the source, its lineage identity; with ``lineage_path``
    the run's lineage is added to the table there.
    """
    stream = subscribe(spark, source_path, channels, start, True, file_name, max_files_per_trigger)
    stream = decrypt_payloads(stream, cipher_key, on_error="fail")
    if lineage_path is not None:
        runs = read_run_lineage(spark, lineage_path).where(F.col("reference_name") == reference_name)
        run = (runs.agg(F.max("run")).first()[0] or 0) + 1
        stream = stream.withColumn(RUN, F.lit(run))
    query = start_landing(stream, sink_path, checkpoint, query_name=reference_name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if lineage_path is not None:
        record_run(spark, sink_path, lineage_path, reference_name, run)
    landed = sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)
    return IngestRun(str(query.id), str(query.runId), landed)


def ingest_lineage(spark: SparkSession, sink_path: str, reference_name: str) -> DataFrame:
    """Per-channel lineage of everything a source has landed."""
    return lineage(read_landed(spark, sink_path), reference_name)


def record_run(spark: SparkSession, sink_path: str, lineage_path: str, reference_name: str, run: int) -> None:
    """Add to the lineage table what ``run`` has landed, by channel; one row without a channel if nothing."""
    landed = read_stored(spark, f"channel string, timetoken bigint, {RUN} int", sink_path).where(F.col(RUN) == run)
    record = lineage(landed, reference_name)
    if landed.isEmpty():
        record = spark.createDataFrame([(reference_name, None, 0, None, None)], record.schema)
    record.select(F.lit(run).alias("run"), "*").write.mode("append").parquet(lineage_path)


def read_run_lineage(spark: SparkSession, lineage_path: str) -> DataFrame:
    """The lineage records of all runs; none before the first."""
    return read_stored(spark, RUN_LINEAGE, lineage_path)
