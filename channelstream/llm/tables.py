"""Stored corpus tables, written intermediate tables, bounded samples and runs of rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Later steps that read it several times do not compute it again, and a lost
    executor costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_runs(texts: list[str], chars: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of about ``chars`` characters, one text at least."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``doc_id``.

    The share kept of a label follows from its count over all rows, so that the
    same rows are chosen whatever the partitioning. Labels must be few.
    """
    spread = 1 << 30
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(spread))
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    for r in counts:
        chosen = chosen | ((F.col(label) == F.lit(r[label])) & (drawn < F.lit(int(spread * min(1.0, per_label / r["count"])))))
    return rows.where(chosen)
