"""Stored message logs and tables, read in batch or as a stream.

``subscribe`` turns a Parquet message log, or a folder landed by
``streaming.ingest``, into envelopes of a channel set. It reads with a fixed
schema (no inference, so ``"007"`` stays a string) and applies the channel and
start predicates before the envelope's timetoken check, so both reach the
Parquet scan as pushed filters and, on a landed folder, prune channel
directories. Batch and streaming reads return the same multiset.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.channels import parse_channel_list
from ..operators.envelope import to_envelope
from ..schema import CONFIGS, ENVELOPE_READ, FETCHES, LOG, MEMBERS, OFFSETS

# Partition column of a landed folder: all messages of a channel lie in one directory, so a
# selection reads the directories of its channels only. The exact channel stays in the data files.
CHANNEL_KEY = "channel_key"

# Directories that channels are dealt to by their hash. With one for each channel, the number
# of files would grow with that of quiet channels, and every read and write with it.
DIRECTORIES = 256

# Longest directory name made from a channel's own; file systems end at 255.
LONGEST_NAME = 200

# What ``subscribe`` reads: the envelope, plus the directory key of a landed
# folder (declared so Spark does not infer it; simply null when the folder is
# not partitioned).
SUBSCRIBE_READ = StructType(ENVELOPE_READ.fields + [StructField(CHANNEL_KEY, StringType(), True)])


def channel_directory(channel: Column) -> Column:
    """The landed directory of a channel."""
    number = F.pmod(F.xxhash64(channel), F.lit(DIRECTORIES)).cast("string")
    return F.when(channel.isNull(), "none").otherwise(F.concat(F.lit("hash-"), number))


def own_directory(channel: Column) -> Column:
    """The directory of a channel in folders landed when each had its own: its name URL-encoded, or a digest."""
    name = F.url_encode(channel)
    stored = F.length(F.replace(name, F.lit("%"), F.lit("%25")))  # as Spark escapes it once more
    return F.when(stored <= LONGEST_NAME, F.concat(F.lit("name-"), name)).otherwise(F.concat(F.lit("digest-"), F.sha2(channel, 256)))


# Stored tables of a deployment and their layouts.
TABLES = {
    "channel_log": LOG,
    "transport_fetches": FETCHES,
    "source_configs": CONFIGS,
    "source_offsets": OFFSETS,
    "group_members": MEMBERS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table read with its declared schema (columns as declared, no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A message log (envelope plus ``received_at``) in batch."""
    return spark.read.schema(LOG).parquet(path)


def _reader(spark: SparkSession, path: str, schema: StructType, streaming: bool, file_name: str | None,
            max_files_per_trigger: int | None):
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    if file_name is not None:
        # Braces make the name a pattern: a stream takes a single file by a pattern only.
        path = f"{path.rstrip('/')}/{{{file_name}}}"
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_name: str | None = None,
    schema: StructType = LOG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw message rows of a folder (optionally only of what is named ``file_name`` in it).

    A stored table is one Parquet file or a folder of part files; ``file_name`` finds
    either, in batch and as a stream.
    """
    return _reader(spark, path, schema, streaming, file_name, max_files_per_trigger)


def subscribe(
    spark: SparkSession,
    path: str,
    channels: str | Iterable[str] | None = None,
    start: str | int = "earliest",
    streaming: bool = True,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelopes of the messages stored at ``path``, as a stream or in batch.

    ``channels`` is a comma list or a list (``None`` reads every channel);
    ``start`` is ``"earliest"`` or a timetoken after which to begin (exclusive).
    A selected message without a timetoken fails the job.
    """
    df = _reader(spark, path, SUBSCRIBE_READ, streaming, file_name, max_files_per_trigger)
    return select_envelopes(df, channels, start)


def select_envelopes(df: DataFrame, channels: str | Iterable[str] | None = None, start: str | int = "earliest") -> DataFrame:
    """Channel and start selection, then the envelope, in the order that keeps pushdown."""
    if channels is not None:
        wanted = parse_channel_list(channels)
        df = df.where(F.col("channel").isin(wanted))
        if CHANNEL_KEY in df.columns:
            # Folds to literals, so it prunes directories like any partition filter.
            directories = [directory(F.lit(c)) for c in wanted for directory in (channel_directory, own_directory)]
            df = df.where(F.col(CHANNEL_KEY).isin(directories) | F.col(CHANNEL_KEY).isNull())
    bound = None
    if start != "earliest":
        bound = int(start)
        # Keep nulls up to the envelope so a missing timetoken still fails the job.
        df = df.where((F.col("timetoken") > F.lit(bound)) | F.col("timetoken").isNull())
    env = to_envelope(df)
    if bound is not None:
        env = env.where(F.col("timetoken") > F.lit(bound))
    return env
