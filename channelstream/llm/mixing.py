"""Interleave the sources of a corpus to target weights, in DataFrame functions only.

Each source's documents are put in a random but repeatable order and cut into
blocks of about equal size. The ideal mixture is a flow in which every source
advances by its weight at any time; a source that runs out leaves its share to the
others, by their weights. Blocks are scheduled as in Pfair scheduling: a block may
run from the slot in which its part of the flow begins and must have run by the end
of the slot in which that ends, and each slot takes the released block with the
earliest deadline. So at every slot, however many there are, each source is less
than one block from its exact share.

Every document is used once. The order depends on the numbers of blocks and the
weights alone. It is worked out once, with some tens of bytes for each block,
and applied to the documents by a join.
"""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table

BLOCK_BYTES = 1 << 20

# Weights are whole numbers of such parts, so that the schedule is exact; rounding
# to them moves no block in a corpus of fewer blocks.
WEIGHT_PARTS = 1 << 48

# Default weights follow a source's size to this power, which favours small sources.
TEMPERATURE = 0.5


def block_order(blocks: Mapping[str, int], weights: Mapping[str, int]) -> Iterator[tuple[str, int]]:
    """Which block (source, number within the source) each slot takes.

    ``blocks`` and ``weights`` are positive whole numbers.
    """
    # The flow's progress for a weight of one, in whole units fine enough to tell all points apart.
    unit = max(weights.values(), default=1) ** 2 * 2
    ends = sorted((n * unit // weights[s], s) for s, n in blocks.items())
    points, finished, active = [e for e, _ in ends], [0], [sum(weights[s] for s in blocks)]
    for _, s in ends:
        finished.append(finished[-1] + blocks[s])
        active.append(active[-1] - weights[s])

    def reached(source: str, n: int) -> tuple[int, int]:
        """The time at which the flow has brought ``n`` blocks of a source, rounded down and up."""
        gone = bisect_right(points, n * unit // weights[source])
        flowing = n * active[gone]
        return finished[gone] + flowing // weights[source], finished[gone] - -flowing // weights[source]

    # One block of each source is in play: the next one is released when it has run, or later.
    waiting, ready = [(0, s, 0) for s in sorted(blocks)], []
    for slot in range(finished[-1]):
        while waiting and waiting[0][0] <= slot:
            _, source, j = heapq.heappop(waiting)
            heapq.heappush(ready, (reached(source, j + 1)[1], source, j))
        _, source, j = heapq.heappop(ready)
        yield source, j
        if j + 1 < blocks[source]:
            heapq.heappush(waiting, (reached(source, j + 1)[0], source, j + 1))


def slot_table(spark: SparkSession, blocks: Mapping[str, int], weights: Mapping[str, int]) -> DataFrame:
    """``_source, source_block, slot`` of all blocks."""
    names = sorted(blocks)
    number = {s: i for i, s in enumerate(names)}
    taken, block = array("i"), array("q")
    for source, j in block_order(blocks, weights):
        taken.append(number[source])
        block.append(j)
    sources = pa.DictionaryArray.from_arrays(np.array(taken, np.int32), pa.array(names, pa.string()))
    return spark.createDataFrame(pa.table({
        "_source": sources.cast(pa.string()), "source_block": np.array(block, np.int64), "slot": np.arange(len(taken)),
    }))


def mix(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_bytes: int = BLOCK_BYTES, seed: int = 0
) -> DataFrame:
    """``docs`` with ``source_block`` and ``slot``, the place of the block in the mixture.

    Sort by ``slot`` to read the mixture. ``weights`` gives sources' relative
    weights; a source that it leaves out, or all of them without it, weighs its
    size to the power ``TEMPERATURE`` relative to the others left out. Documents
    without a source form one of their own. A null text has no size. Columns of
    these names in ``docs`` are replaced; repeated rows are placed each for itself.
    """
    spark = docs.sparkSession
    named = F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    rows = docs.drop("source_block", "slot").withColumns({
        "_source": named, "_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "_drawn": F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")),
    })
    totals = rows.groupBy("_source").agg(F.sum("_bytes").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["_source"]: r["size"] for r in totals}
    given = {"null" if s is None else f"={s}": w for s, w in (weights or {}).items()}
    wanted = {s: given.get(s, max(size, 1) ** TEMPERATURE) for s, size in sizes.items()}
    total = sum(wanted.values())
    parts = {s: max(1, round(WEIGHT_PARTS * (w / sum(wanted.values())))) for s, w in wanted.items()}
    slots = slot_table(spark, {s: size // block_bytes + 1 for s, size in sizes.items()}, parts)

    # A running total in two steps: slices of a source, then documents of a slice.
    slices = math.isqrt(sum(r["n"] for r in totals)) + 1
    rows = rows.withColumn("_slice", F.pmod(F.shiftright("_drawn", 20), F.lit(slices)))
    before = rows.groupBy("_source", "_slice").agg(F.sum("_bytes").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("_source", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_slice").orderBy("_drawn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(before, ["_source", "_slice"]).withColumn(
        "source_block", F.floor((F.col("_before") + F.coalesce(F.sum("_bytes").over(within), F.lit(0))) / block_bytes)
    )

    kept = [c for c in docs.columns if c not in ("source_block", "slot")]
    return rows.join(slots, ["_source", "source_block"]).select(*kept, "source_block", "slot")


def mixture_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every stored document in a mixture that favours small sources."""
    return mix(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "source_block", "slot")
