"""Phrases whose words occur together more often than by chance, mined exactly.

A phrase is one to three words in a row, within a piece of text between punctuation or
line ends. Phrases that occur ``LEAST`` times at least are found in two passes.

1. Phrases are dealt by hash to parts. For each part, Misra-Gries summaries of the
   texts are merged: a table of counters that, when it outgrows its capacity, lowers
   all of them by the same amount. With a capacity above the part's occurrences
   divided by ``LEAST``, counters are lowered by less than ``LEAST`` in total, so every
   frequent phrase keeps one. A counter plus that amount is an upper bound of the
   phrase's occurrences, and phrases with too low a bound go as well.
2. The texts are read again, and the phrases that are left are counted exactly, as
   text. Which ones these are is told by a bit map of their hashes. Its size is bounded
   (``LARGEST_MAP``); a fuller map lets more phrases through to be counted, and never
   loses one.

Each part covers the same amount of text at any corpus size, so a task's memory does
not grow with the corpus. A phrase that is everywhere costs one counter in each summary.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import bounded_runs, read_table, written

LONGEST = 3
LEAST = 10

# A phrase is dropped if a longer one around it makes up this share of its occurrences.
COVERED_PERCENT = 50

# Phrases reported for each language.
REPORTED = 2000

UNKNOWN_LANGUAGE = "und"

# Bytes of text for each part of the summaries, and the most parts there are (as a power of two).
PART_BYTES = 4 << 20
MOST_PART_BITS = 20

# Capacity of a part's summary, as a multiple of the least that loses no frequent phrase.
CAPACITY_FACTOR = 4

# Bits of the map for each phrase that is left, and bytes of the largest map.
BITS_PER_PHRASE = 16
LARGEST_MAP = 32 << 20

# Characters of text that are summed up at once, and whose phrases are counted as text at once.
RUN_CHARS = 4_000_000
COUNTED_CHARS = 1_000_000

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WIDE_SPACE = re.compile(rb"[ \t]+")

_rng = np.random.default_rng(12)
_FACTORS = _rng.integers(1, 1 << 63, LONGEST + 1, np.uint64) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Words:
    """All words of some texts, as bounds in ``raw``, where one space lies between two words of a piece."""

    def __init__(self, texts: list[str], languages: list[str]):
        raws = [t.encode("utf-8", "surrogatepass") for t in texts]
        raw = b"\n".join([*raws, b""]).lower()  # of bytes: lowers A to Z only
        if b"\t" in raw or b"  " in raw:
            raw = _WIDE_SPACE.sub(b" ", raw)
        self.raw = raw
        codes = np.frombuffer(raw, np.uint8)
        kind = np.zeros(256, np.int8)
        kind[32], kind[list(_PIECE_ENDS)] = 1, 2
        kinds = kind[codes]
        edges = np.flatnonzero(np.diff((kinds == 0).astype(np.int8), prepend=0, append=0))
        self.begin, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[self.begin]
        self.languages = sorted(set(languages))
        line = np.cumsum(codes == 10, dtype=np.int32)[self.begin]  # texts may hold line ends of their own
        last_line = np.cumsum([r.count(b"\n") + 1 for r in raws])
        text = np.searchsorted(last_line, line, "right")
        self.language = np.array([self.languages.index(name) for name in languages], np.int64)[text]
        self.hashes = self._hash(np.frombuffer(raw + bytes(8), np.uint8))

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        """A hash of each word, from eight bytes at a time."""
        left = self.end - self.begin
        total, open_, at = left.astype(np.uint64), np.arange(len(left)), 0
        eights = np.lib.stride_tricks.sliding_window_view(codes, 8)
        while len(open_):
            value = eights[self.begin[open_] + at].view(np.uint64)[:, 0]
            unused = np.maximum(8 - (left[open_] - at), 0).astype(np.uint64) * np.uint64(8)
            total[open_] = _mixed(total[open_] * _FACTORS[0] + ((value << unused) >> unused))
            at += 8
            open_ = open_[left[open_] > at]
        return total

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all phrases of ``size`` words, and the phrases' hashes by language."""
        last = len(self.begin) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.piece[:last] == self.piece[size - 1 :])
        seeds = [int.from_bytes(hashlib.blake2b(f"{size} {n}".encode(), digest_size=8).digest(), "little") for n in self.languages]
        total = np.array(seeds, np.uint64)[self.language[first]]
        for place in range(size):
            total = total + self.hashes[first + place] * _FACTORS[place + 1]
        return first, _mixed(total)


def _texts(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[Words]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        languages = [UNKNOWN_LANGUAGE if name is None else str(name) for name in batch.column("lang").to_pylist()]
        for begin, end in bounded_runs(texts, chars):
            yield Words(texts[begin:end], languages[begin:end])


def merged(grams: list[np.ndarray], counts: list[np.ndarray], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum up tables of counters; beyond ``capacity`` lower all, and tell by how much."""
    gram, count = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(gram, kind="stable")
    gram, count = gram[order], count[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])) if len(gram) else np.zeros(0, np.int64)
    gram, count = gram[first], np.add.reduceat(count, first) if len(first) else count
    if len(gram) <= capacity:
        return gram, count, 0
    lowered = int(np.partition(count, len(count) - capacity - 1)[len(count) - capacity - 1])
    kept = count > lowered
    return gram[kept], count[kept] - lowered, lowered


def summaries(docs: DataFrame, part_bits: int) -> DataFrame:
    """``part, mass, grams, counts``: for each stretch of text and part, its phrases' hashes and counts."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _texts(batches, RUN_CHARS):
            hashes = np.concatenate([words.phrases(size)[1] for size in range(1, LONGEST + 1)])
            grams, counts = np.unique(hashes, return_counts=True)
            part = (grams >> np.uint64(63 - part_bits) >> np.uint64(1)).astype(np.int64)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
            bounds = list(zip(first, [*first[1:], len(part)]))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part[first] if len(part) else [], pa.int64()),
                "mass": pa.array([int(counts[b:e].sum()) for b, e in bounds], pa.int64()),
                "grams": pa.array([grams[b:e].tobytes() for b, e in bounds], pa.binary()),
                "counts": pa.array([counts[b:e].astype(np.uint32).tobytes() for b, e in bounds], pa.binary()),
            })

    return docs.select("lang", "text").mapInArrow(sum_up, "part long, mass long, grams binary, counts binary")


def possible_phrases(docs: DataFrame, part_bits: int, least: int = LEAST) -> DataFrame:
    """``part, grams``: hashes of all phrases that occur ``least`` times at least, and of few others."""
    total = F.sum("mass").over(Window.partitionBy("part"))
    rows = summaries(docs, part_bits).withColumn("mass", total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = (r for batch in batches for r in zip(*batch.columns))
        for (part, mass), group in groupby(stored, key=lambda r: (r[0].as_py(), r[1].as_py())):
            capacity = CAPACITY_FACTOR * mass // least + 1
            grams, counts, held, lowered = [], [], 0, 0
            for _, _, gram, count in group:
                grams.append(np.frombuffer(gram.as_buffer(), np.uint64))
                counts.append(np.frombuffer(count.as_buffer(), np.uint32).astype(np.int64))
                held += len(grams[-1])
                if held > 2 * capacity:
                    gram, count, less = merged(grams, counts, capacity)
                    grams, counts, held, lowered = [gram], [count], len(gram), lowered + less
            gram, count, less = merged(grams, counts, capacity)
            left = gram[count + lowered + less >= least]
            yield pa.RecordBatch.from_pydict({"part": [part], "grams": pa.array([left.tobytes()], pa.binary())})

    return rows.mapInArrow(merge, "part long, grams binary")


def phrase_map(possible: DataFrame, part_bits: int) -> np.ndarray:
    """A bit map of phrase hashes: bit ``k`` is set if a hash begins with the bits of ``k``."""
    phrases = possible.agg(F.coalesce(F.sum(F.octet_length("grams")), F.lit(0))).first()[0] // 8
    bits = max(min((phrases * BITS_PER_PHRASE).bit_length(), (LARGEST_MAP * 8).bit_length() - 1), part_bits + 3)
    size = 1 << (bits - part_bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = []
            for grams in batch.column("grams").to_pylist():
                marks = np.zeros(size, bool)
                marks[(np.frombuffer(grams, np.uint64) >> np.uint64(64 - bits)).astype(np.int64) & (size - 1)] = True
                slices.append(np.packbits(marks).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(slices, pa.binary())], ["part", "marks"])

    whole = np.zeros((1 << part_bits, size // 8), np.uint8)
    for row in possible.mapInArrow(mark, "part long, marks binary").toLocalIterator():
        whole[row.part] = np.frombuffer(row.marks, np.uint8)
    return whole.ravel()


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, n`` of all phrases that occur ``least`` times at least in a language.

    A row without a phrase holds the number of all words of the language.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    part_bits = min((size // PART_BYTES).bit_length(), MOST_PART_BITS)
    marks = phrase_map(written(possible_phrases(docs, part_bits, least), "possible-phrases"), part_bits)
    shared, bits = docs.sparkSession.sparkContext.broadcast(marks), (len(marks) * 8).bit_length() - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for words in _texts(batches, COUNTED_CHARS):
            found = [Counter({None: int(n)}) for n in np.bincount(words.language, minlength=len(words.languages))]
            for size in range(1, LONGEST + 1):
                first, hashes = words.phrases(size)
                at = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                first = first[(marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
                for k, counter in enumerate(found):
                    own = first[words.language[first] == k]
                    begin, end = words.begin[own].tolist(), words.end[own + size - 1].tolist()
                    counter.update([words.raw[b:e] for b, e in zip(begin, end)])
            for name, counter in zip(words.languages, found):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(counter), pa.string()),
                    "phrase": pa.array(list(counter), pa.binary()).cast(pa.string()),
                    "n": pa.array(counter.values(), pa.int64()),
                })

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, reported: int = REPORTED, least: int = LEAST) -> DataFrame:
    """Each language's phrases of two or three words that hold together best.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase, ``l`` and ``r``
    the two parts that it falls into most easily, ``n`` all words of the language. The
    score is ``a * a / (l * r)`` in millionths, so 1,000,000 means that neither part
    occurs without the other. Phrases that mostly occur within a longer one are left out.

    A null text counts as empty and a null language as ``und``. Repeated rows count as
    often as they occur, and other columns are ignored.
    """
    frequent = written(frequent_phrases(docs, least), "frequent-phrases")
    known = frequent.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def joined(begin: int, size: int) -> Column:
        return F.array_join(F.slice("words", begin, size), " ")

    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("cut"), F.array_join(F.slice("words", 1, k), " ").alias("left"),
        F.array_join(F.slice("words", k + 1, F.size("words") - k), " ").alias("right"),
    ))
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    wide = lambda column: F.col(column).cast("decimal(19,0)")
    scored = (
        phrases.select("lang", "phrase", "a", F.inline(cuts))
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.call_function("div", wide("a") * wide("a") * F.lit(1_000_000), wide("l") * wide("r")))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    around = phrases.where(F.size("words") == 3).select(
        "lang", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"), "a"
    ).groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("covered").isNull() | (F.col("covered") * 100 < F.col("a") * COVERED_PERCENT)
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= reported)
    totals = frequent.where("phrase IS NULL").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of the stored documents, by language."""
    return collocations(read_table(spark, tables_dir, "documents"))
