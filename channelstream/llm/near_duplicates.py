"""Near-duplicate texts: a similarity join on word shingles with Bayesian pruning.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.

1. Every text gets a MinHash signature and a digest of its shingle set. Texts with
   equal sets are one text from here on, counted with its number of copies.
2. Signatures are cut into bands. Texts that agree in a band are candidates; each
   is tied to one text of its bucket, never to all, and the components of these
   ties are the only places where links can be.
3. Within a component, texts are compared in square blocks. A block looks at the
   signatures a few values at a time and drops a pair as soon as it is all but
   impossible, given the values that agree so far, that the pair reaches the
   threshold. What is left is decided on the shingle sets themselves.
4. A block returns one row per text: the number of its links, and one text that it
   hangs together with. Pairs are never written out, however large a group is.

With 24 bands of 5 values, a pair at the threshold itself is missed by all bands
with a probability of 7 in 100,000, and closer pairs far less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import bounded_runs, read_table, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8

BANDS, BAND_VALUES = 24, 5
VALUES = BANDS * BAND_VALUES

# Pruning looks at so many more signature values at a time, and drops a pair once the
# probability that it reaches the threshold is below the tolerance.
STEP_VALUES = 20
TOLERANCE = 1e-6

# Texts on each side of a block, and shingles compared at once.
BLOCK_TEXTS = 400
BLOCK_SHINGLES = 1 << 14

REMEMBERED_WORDS = 500_000
RUN_CHARS = 4_000_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 1 << 63, VALUES, np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(1, 1 << 63, VALUES, np.uint64)
_PLACES = _rng.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)

_words: dict[str, int] = {}


def _word_hashes(words: list[str]) -> np.ndarray:
    if len(_words) > REMEMBERED_WORDS:
        _words.clear()
    for w in set(words).difference(_words):
        _words[w] = int.from_bytes(hashlib.blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
    return np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles.

    A text of fewer words than a shingle is one shingle; without words it has none.
    """
    sets = []
    for text in texts:
        hashes = _word_hashes(text.lower().split())
        n = max(len(hashes) - SHINGLE_WORDS + 1, min(len(hashes), 1))
        total = np.zeros(n, np.uint64)
        for place, factor in enumerate(_PLACES):
            part = hashes[place : place + n]
            total[: len(part)] += (part ^ (part >> np.uint64(29))) * factor
        sets.append(np.unique(total))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of sets, one row each; zeros for an empty set."""
    out = np.zeros((len(sets), VALUES), np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        hashes = np.concatenate([sets[i] for i in filled])
        begin = np.cumsum([0] + [len(sets[i]) for i in filled[:-1]])
        for k in range(VALUES):
            mixed = ((hashes ^ _SHIFTS[k]) * _FACTORS[k]) >> np.uint64(32)
            out[filled, k] = np.minimum.reduceat(mixed, begin)
    return out


def least_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After how many values how many must agree for a pair to stay.

    With all similarities equally likely beforehand and ``m`` of ``n`` values equal,
    the similarity reaches ``t`` with the probability that ``n + 1`` draws, each a
    success with probability ``t``, succeed ``m`` times at most.
    """
    least = {}
    for n in range(STEP_VALUES, VALUES + 1, STEP_VALUES):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least[n] = m
    return least


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
    """Matrix of the pairs whose shingle sets reach the threshold."""
    agree = np.zeros((len(left), len(right)), np.int32)
    open_ = np.ones(agree.shape, bool)
    for n, least in least_agreements().items():
        for k in range(n - STEP_VALUES, n):
            agree += left_values[:, k, None] == right_values[None, :, k]
        open_ &= agree >= least
        if not open_.any():
            return open_
    rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
    sides = [left[i] for i in rows], [right[j] for j in columns]
    common = np.intersect1d(np.concatenate(sides[0]), np.concatenate(sides[1]))
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for begin in range(0, len(common), BLOCK_SHINGLES):
        part = common[begin : begin + BLOCK_SHINGLES]
        held = []
        for side in sides:
            matrix = np.zeros((len(side), len(part)), np.float32)
            for i, s in enumerate(side):
                s = s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], "right")]
                at = np.searchsorted(part, s)
                matrix[i, at[part[at] == s]] = 1
            held.append(matrix)
        shared += held[0] @ held[1].T
    sizes = np.array([len(s) for s in sides[0]])[:, None] + np.array([len(s) for s in sides[1]])[None, :]
    linked = np.zeros(open_.shape, bool)
    linked[np.ix_(rows, columns)] = shared >= THRESHOLD * (sizes - shared) - 1e-3
    return linked & open_


def sign(docs: DataFrame) -> DataFrame:
    """``doc_id, content, signature``: the digest of each text's shingle set and its MinHash values."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in bounded_runs(texts, RUN_CHARS):
                sets = shingle_sets(texts[begin:end])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(begin, end - begin),
                    "content": pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                    "signature": pa.array([v.tobytes() if len(s) else None for s, v in zip(sets, signatures(sets))], pa.binary()),
                })
        _words.clear()  # the worker may live on

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(signed, f"doc_id {kind}, content binary, signature binary")


def candidate_groups(contents: DataFrame) -> DataFrame:
    """``content, component``: texts that agree in a band, directly or through others."""
    width = BAND_VALUES * 4
    bands = contents.where("signature IS NOT NULL").select(
        "content", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    ).select("content", F.xxhash64("band", F.substring("signature", F.col("band") * width + 1, F.lit(width))).alias("bucket"))
    heads = bands.groupBy("bucket").agg(F.min("content").alias("head"), F.max("content").alias("last")).where("head != last")
    edges = bands.join(heads.select("bucket", "head"), "bucket").where("content != head")
    return connected_components(edges.select(F.col("head").alias("a"), F.col("content").alias("b"))).withColumnRenamed("node", "content")


def compare_blocks(members: DataFrame) -> DataFrame:
    """``content, links, hangs_with`` from each block that a text takes part in.

    ``members``: ``component, left, right`` (the block), ``side`` (which of the two
    the text belongs to), ``content, copies, signature, text``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, one, other), block in groupby(rows, key=lambda r: r[:3]):
            texts = {}
            for _, _, _, side, content, copies, signature, text in block:
                if content not in texts:
                    (found,) = shingle_sets([text or ""])
                    if hashlib.md5(found.tobytes()).digest() == content:  # else another text under the same id
                        texts[content] = (side, copies, np.frombuffer(signature, np.uint32), found)
            names = sorted(texts)
            sides = [[i for i, c in enumerate(names) if texts[c][0] == side] for side in (one, other)]
            if not sides[0] or not sides[1]:
                continue
            values = np.stack([texts[c][2] for c in names])
            pairs = linked_pairs(*([texts[names[i]][3] for i in side] for side in sides), *(values[side] for side in sides))
            linked = np.zeros((len(names), len(names)), bool)
            linked[np.ix_(*sides)] = pairs
            linked |= linked.T
            np.fill_diagonal(linked, False)
            links = linked @ np.array([texts[c][1] for c in names], np.int64)
            label, before = np.arange(len(names)), None
            while before is None or (label != before).any():
                before = label
                label = np.minimum(label, np.where(linked, label, len(names)).min(axis=1))
            at = np.flatnonzero(links)
            if len(at):
                yield pa.RecordBatch.from_pydict({
                    "content": pa.array([names[i] for i in at], pa.binary()), "links": pa.array(links[at]),
                    "hangs_with": pa.array([names[i] for i in label[at]], pa.binary()),
                })

    order = ["component", "left", "right"]
    dealt = members.repartition(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(compare, "content binary, links long, hangs_with binary")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    ``n_links`` counts the other documents that this one is linked to, copies
    included; ``class_id`` is the smallest ``doc_id`` among all that hang together
    through links. Null texts and texts without words are copies of each other.
    Rows that repeat a ``doc_id`` count as documents of their own.
    """
    signed = written(sign(docs), "signatures")
    contents = signed.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")
    )
    groups = written(candidate_groups(contents), "candidates")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = contents.join(groups, "content").join(blocks, "component").withColumn(
        "side", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    )
    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    members = members.join(texts, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "across", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    found = written(compare_blocks(members.select(
        "component", F.least("side", "across").alias("left"), F.greatest("side", "across").alias("right"),
        "side", "content", "copies", "signature", "text",
    )), "links")
    classes = connected_components(found.select(F.col("content").alias("a"), F.col("hangs_with").alias("b")))
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    linked = contents.select("content", "doc_id", "copies").join(links, "content", "left").join(
        classes.withColumnRenamed("node", "content"), "content", "left"
    ).withColumn("component", F.coalesce("component", "content"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    linked = linked.join(smallest, "component").select(
        "content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "content").join(linked, "content").select("doc_id", "class_id", "n_links")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicate stored documents and each document's number of links."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"))
