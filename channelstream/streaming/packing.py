"""A landed folder whose small files are packed into large ones while others read it.

Every landing writes a part of its own, and then one row to the folder's table of parts:
which landings it holds. Packing writes the messages of several neighbouring parts anew,
as one, and adds a row for it. From that moment readers take the packed part in place
of those it covers. A part without its row does not exist for anyone, so a landing or a
packing that breaks off changes nothing.

Covered parts stay where they are, for readers that began before; ``replaced_parts`` lists
them for whoever clears the storage.
"""

from __future__ import annotations

import uuid
from itertools import groupby

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ..schema import ENVELOPE_COLUMNS, ENVELOPE_READ
from ..session import read_stored

PARTS = "first bigint, last bigint, part string, n_messages bigint"

# Parts with so many messages are large enough and are not packed again.
PACKED_MESSAGES = 10_000_000


def _parts(spark: SparkSession, folder: str) -> tuple[list[Row], list[Row]]:
    """The parts that readers take, in order of landing, and those that these replace."""
    live, replaced = [], []
    for part in sorted(read_stored(spark, PARTS, f"{folder}/parts").collect(), key=lambda p: (p.first, -p.last)):
        (live if not live or part.last > live[-1].last else replaced).append(part)
    return live, replaced


def _store(messages: DataFrame, folder: str, first: int, last: int) -> None:
    part, observed = uuid.uuid4().hex, Observation()
    gathered = messages.select(*ENVELOPE_COLUMNS).observe(observed, F.count(F.lit(1)).alias("n")).hint("rebalance", "channel")
    gathered.sortWithinPartitions("channel", "timetoken").write.parquet(f"{folder}/rows/{part}")
    row = messages.sparkSession.createDataFrame([(first, last, part, observed.get["n"])], PARTS)
    row.coalesce(1).write.mode("append").parquet(f"{folder}/parts")


def land_part(messages: DataFrame, folder: str) -> None:
    """Add messages to the folder. One landing at a time; packing may go on meanwhile."""
    live, _ = _parts(messages.sparkSession, folder)
    number = live[-1].last + 1 if live else 1
    _store(messages, folder, number, number)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All messages landed by now, each once, whatever is packed before the result is read."""
    live, _ = _parts(spark, folder)
    if not live:
        return spark.createDataFrame([], ENVELOPE_READ)
    return spark.read.schema(ENVELOPE_READ).parquet(*(f"{folder}/rows/{p.part}" for p in live))


def pack(spark: SparkSession, folder: str, packed_messages: int = PACKED_MESSAGES) -> int:
    """Pack each row of neighbouring small parts into one; returns how many parts were packed."""
    live, _ = _parts(spark, folder)
    done = 0
    for small, group in groupby(live, key=lambda p: p.n_messages < packed_messages):
        parts = list(group)
        if small and len(parts) > 1:
            rows = spark.read.schema(ENVELOPE_READ).parquet(*(f"{folder}/rows/{p.part}" for p in parts))
            _store(rows, folder, parts[0].first, parts[-1].last)
            done += len(parts)
    return done


def replaced_parts(spark: SparkSession, folder: str) -> list[str]:
    """Folders of parts that no new reader takes."""
    return [f"{folder}/rows/{p.part}" for p in _parts(spark, folder)[1]]
