"""Similarity fingerprints of texts made of their most improbable byte windows.

Every window of 32 bytes has an entropy, measured by how many pairs of equal bytes
it holds. How often each value occurs over all texts of the corpus ranks windows
from rare to common; windows that say next to nothing, such as runs of one
character, do not count unless a text has no others. A window becomes a feature of
its text when it is the rarest among its neighbours often enough; where none is, those
that are it most often do, so every text but the empty one has a feature. Features go into a chain of Bloom
filters of a fixed size and a fixed number of features each, so a fingerprint
grows slowly with its text. Two fingerprints are compared by the overlap of their
filters' bits, beyond what chance gives and relative to the most there could be.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WINDOW = 32
PAIRS = WINDOW * (WINDOW - 1) // 2

# More equal pairs than this mean less than two bits of collision entropy.
MOST_PAIRS = WINDOW * (WINDOW // 4 - 1) // 2

# A feature is the rarest in this many of the stretches of NEIGHBOURS windows around it.
NEIGHBOURS = 16
LEAST_WINS = 4

FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For every window of ``data``, how many pairs of its bytes are equal."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64)
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        equal = data[lag:] == data[:-lag]
        ahead[:-lag] += equal
        behind[lag:] += equal
    change = behind[WINDOW:].astype(np.int64) - ahead[: n - 1]
    counts = np.bincount(data[:WINDOW])
    return np.append(0, np.cumsum(change)) + (counts * (counts - 1) // 2).sum()


def features(data: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Hashes of a text's features, in order of first occurrence."""
    if len(data) < WINDOW:
        data = np.append(data, np.zeros(WINDOW - len(data), np.uint8)) if len(data) else data
        at = np.arange(min(len(data), 1))
    else:
        n = len(data) - WINDOW + 1
        best = rank[equal_pairs(data)] * (1 << 40) + np.arange(n)
        reach, span = min(NEIGHBOURS, n), 1
        while span < reach:
            step = min(span, reach - span)
            best = np.minimum(best[:-step], best[step:])
            span += step
        first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        wins = np.diff(np.append(first, len(best)))
        chosen = best[first][wins >= min(LEAST_WINS, wins.max())]
        telling = chosen >> 40 < len(rank)
        at = (chosen[telling] if telling.any() else chosen) & ((1 << 40) - 1)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at] if len(at) else np.zeros((0, WINDOW), np.uint8)
    parts = np.ascontiguousarray(windows).view(np.uint64)
    mixed = np.zeros(len(parts), np.uint64)
    for column, factor in zip(parts.T, _MIX):
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ column) * factor
    mixed ^= mixed >> np.uint64(29)
    return mixed[np.sort(np.unique(mixed, return_index=True)[1])]


def fingerprint(text: str, rank: np.ndarray) -> str:
    """The text's chain of Bloom filters in base64; empty for an empty text."""
    found = features(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), rank)
    if not len(found):
        return ""
    filters = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    which = np.arange(len(found)) // FILTER_FEATURES
    for k in range(HASHES):
        filters[which, (found >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def _bits(digest: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(digest), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32)


def likeness(one: str, other: str) -> float:
    """0 (nothing in common) to 1 (equal) for two fingerprints."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = sorted((_bits(one), _bits(other)), key=len)
    best_a, best_b, full_b = [], np.zeros(len(b)), b.sum(axis=1)
    for begin in range(0, len(a), 256):
        rows = a[begin : begin + 256]
        full = rows.sum(axis=1)[:, None]
        chance = full * full_b / FILTER_BITS
        score = np.clip((rows @ b.T - chance) / (np.minimum(full, full_b) - chance), 0, 1)
        best_a.append(score.max(axis=1))
        best_b = np.maximum(best_b, score.max(axis=0))
    mean = np.average(np.concatenate(best_a), weights=a.sum(axis=1))
    if len(a) == len(b):
        mean = (mean + np.average(best_b, weights=full_b)) / 2
    return float(min(max(mean, 0.0), 1.0))


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each number of equal pairs, rarest first, from all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PAIRS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                total += np.bincount(equal_pairs(data), minlength=PAIRS + 1)
        yield pa.RecordBatch.from_pydict({"pairs": pa.array(np.arange(PAIRS + 1)), "n": pa.array(total)})

    counted = docs.select("text").mapInArrow(count, "pairs long, n long").groupBy("pairs").agg(F.sum("n").alias("n"))
    number = np.zeros(PAIRS + 1, np.int64)
    for r in counted.collect():  # one row for each possible number of pairs
        number[r.pairs] = r.n
    rank = np.empty(PAIRS + 1, np.int64)
    rank[np.lexsort((np.arange(PAIRS + 1), number))] = np.arange(PAIRS + 1)
    rank[MOST_PAIRS + 1 :] = PAIRS + 1  # never a feature
    return rank


def with_fingerprints(
    df: DataFrame, rank: np.ndarray, columns: dict[str, str], compare: dict[str, tuple[str, str]], drop: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` with fingerprints of text columns and the likeness of some of them.

    ``columns`` maps a new column to the text column that it fingerprints,
    ``compare`` a new column to the two text columns that it compares. A null text
    counts as empty; the fingerprints of equal texts are equal. Repeated rows get a
    fingerprint each, and columns of these names are replaced. Text columns in
    ``drop`` are left out of the result.
    """
    kept = [f for f in df.schema.fields if f.name not in {*columns, *compare, *drop}]
    texts = sorted({*columns.values(), *(c for pair in compare.values() for c in pair)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = lru_cache(maxsize=64)(lambda text: fingerprint(text, rank))  # neighbouring rows may share texts
        for batch in batches:
            found = {c: [] for c in texts}
            for row in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in texts)):
                for c, text in zip(texts, row):
                    found[c].append(recent(text or ""))
            alike = [[likeness(x, y) for x, y in zip(found[a], found[b])] for a, b in compare.values()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
                + [pa.array(found[c], pa.string()) for c in columns.values()] + [pa.array(x, pa.float64()) for x in alike],
                [*(f.name for f in kept), *columns, *compare],
            )

    added = [StructField(c, StringType()) for c in columns] + [StructField(c, DoubleType()) for c in compare]
    return df.mapInArrow(add, StructType(kept + added))
