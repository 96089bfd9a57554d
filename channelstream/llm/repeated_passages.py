"""Remove passages that an earlier document holds already.

A byte goes if it lies in a string of 50 bytes that also starts in a document with
a smaller ``doc_id``. Such strings are found by merging sorted suffixes:

1. Every stretch of 50 bytes has an anchor, its 20 bytes of least hash, so equal
   stretches have equal anchors at equal places. Anchors that occur in one document
   only can be no part of a repeat and are left out.
2. Each task sorts the suffixes that start at the anchors left (as far as a stretch
   around the anchor can reach, and after that the bytes before it), and writes them
   in sorted runs, each suffix without the prefix it shares with the one before.
3. The runs of an anchor's bucket are merged by a loser tree that carries how much
   each suffix has in common with the last one put out, and so never compares a
   known prefix again. Suffixes with the same anchor come out one after another,
   and equal ones together; they tell each stretch's first document.

Frequent passages cost one entry for each run that holds them. Documents that are
copies of an earlier one as a whole go at once and take no part in the merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bounded_runs, read_table

STRETCH = 50
ANCHOR = 20
BEFORE = STRETCH - ANCHOR
WIDTH = STRETCH + BEFORE
PAD = 0xFF  # no byte of a UTF-8 text

# Bytes of text whose anchors meet in one bucket, and characters of text in a run.
BUCKET_BYTES = 8 << 20
RUN_CHARS = 8_000_000
SECTION_BYTES = 1 << 19

# Bytes of a hash that name an anchor. Two anchors of one name cost some work, no repeat.
NAME_BYTES = 6

_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all ``ANCHOR`` bytes in a row."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    parts, size = {1: _CODES[data]}, 1
    while size < 16:
        half = parts[size]
        parts[2 * size] = half[:-size] * power(size) + half[size:]
        size *= 2
    hashes = parts[16][: len(data) - ANCHOR + 1] * power(4) + parts[4][16:]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and name of each anchor, and the first and last stretch that it stands for."""
    stretches = len(data) - STRETCH + 1
    if stretches < 1:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    hashes, places = anchor_hashes(data), []
    low = np.uint64((1 << 20) - 1)
    for begin in range(0, stretches, SECTION_BYTES):
        part = hashes[begin : min(begin + SECTION_BYTES, stretches) + BEFORE]
        best = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        span = 1
        while span < BEFORE + 1:
            step = min(span, BEFORE + 1 - span)
            best = np.minimum(best[:-step], best[step:])
            span += step
        places.append((best & low).astype(np.int64) + begin)
    place = np.concatenate(places)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    names = hashes[place[first]] & np.uint64((1 << 8 * NAME_BYTES) - 1)
    return place[first], names, first, np.append(first[1:], len(place)) - 1


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def packed_names(names: np.ndarray) -> bytes:
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES].tobytes()


def unpacked_names(packed: bytes) -> np.ndarray:
    names = np.zeros((len(packed) // NAME_BYTES, 8), np.uint8)
    names[:, :NAME_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, NAME_BYTES)
    return names.view("<i8").ravel()


def packed_owners(owners: np.ndarray) -> bytes:
    return pa.compress(owners.tobytes(), codec="zstd", asbytes=True)


def unpacked_owners(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), np.int64)


def sorted_run(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Order of the suffixes, which of them (in order) are new, their shared prefixes and the rest."""
    order = np.lexsort(np.ascontiguousarray(suffixes).view(">u8").T[::-1])
    rows = suffixes[order]
    same = np.zeros(rows.shape, bool)
    same[1:] = rows[1:] == rows[:-1]
    shared = np.where(same.all(axis=1), WIDTH, same.argmin(axis=1))
    new = shared < WIDTH
    return order, new, shared[new].astype(np.uint8), pa.compress(
        rows[new][np.arange(WIDTH) >= shared[new][:, None]].tobytes(), codec="zstd", asbytes=True
    )


def unpacked(shared: bytes, rest: bytes) -> list[bytes]:
    """The suffixes of a run in full."""
    out, before, at = [], b"", 0
    rest = pa.decompress(rest, WIDTH * len(shared) - sum(shared), codec="zstd", asbytes=True)
    for n in shared:
        before = before[:n] + rest[at : at + WIDTH - n]
        at += WIDTH - n
        out.append(before)
    return out


def merge_runs(runs: list[tuple[list[bytes], bytes]]) -> Iterator[tuple[bytes, int, int, int]]:
    """Merge sorted runs of (suffixes, prefix shared with the one before).

    Yields each suffix, how much it shares with the last one yielded, its run and its
    place there. The tree keeps the losers' shared prefixes with the last winner: the
    longer one is the smaller suffix, and only a tie needs bytes beyond it compared.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    place, shared = [0] * leaves, [0 if r < len(runs) and runs[r][0] else -1 for r in range(leaves)]

    def beats(a: int, b: int) -> bool:
        n = shared[a]
        if n != shared[b]:
            return n > shared[b]
        if n < 0:
            return True
        x, y = runs[a][0][place[a]], runs[b][0][place[b]]
        differ = int.from_bytes(x[n:]) ^ int.from_bytes(y[n:])
        common = WIDTH - (differ.bit_length() + 7) // 8
        wins = x[n:] <= y[n:]
        shared[b if wins else a] = common
        return wins

    losers = [0] * leaves
    level = list(range(leaves))
    node = leaves
    while len(level) > 1:
        node //= 2
        winners = []
        for i in range(0, len(level), 2):
            a, b = level[i], level[i + 1]
            a, b = (a, b) if beats(a, b) else (b, a)
            losers[node + i // 2] = b
            winners.append(a)
        level = winners
    top = level[0]
    while shared[top] >= 0:
        suffixes, lengths = runs[top]
        yield suffixes[place[top]], shared[top], top, place[top]
        place[top] += 1
        shared[top] = lengths[place[top]] if place[top] < len(suffixes) else -1
        node = (top + leaves) // 2
        while node:
            if not beats(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


def repeats(group: list[tuple[bytes, int, int, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Repeated stretches around one anchor: documents, and the bytes from and to which they go.

    ``group`` has the distinct suffixes with that anchor, each with how far before the
    anchor its first and last stretch begin, and the documents and places that have it.
    """
    if len(group) == 1:  # every stretch around the anchor has the same documents
        _, far, near, docs, places = group[0]
        if len(docs) > 1 and (later := docs > docs.min()).any():
            yield docs[later], places[later] - far, places[later] - near + STRETCH
        return
    first: dict[bytes, int] = {}
    for suffix, far, near, docs, _ in group:
        earliest = int(docs.min())
        for r in range(near, far + 1):
            key = b"%c" % r + suffix[STRETCH : STRETCH + r] + suffix[: STRETCH - r]
            if first.get(key, earliest) >= earliest:
                first[key] = earliest
    for suffix, far, near, docs, places in group:
        owners = [first[b"%c" % r + suffix[STRETCH : STRETCH + r] + suffix[: STRETCH - r]] for r in range(near, far + 1)]
        if len(docs) == 1 and min(owners) == docs[0]:
            continue
        owners = np.array(owners)
        edges = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        for begin, end in zip(edges, np.append(edges[1:], len(owners))):
            later = docs > owners[begin]
            if later.any():
                yield docs[later], places[later] - near - end + 1, places[later] - near - begin + STRETCH


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, hashes``: each document's anchors that occur in other documents too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for begin, end in bounded_runs([t or "" for t in texts], RUN_CHARS):
                found = [np.unique(anchors(as_bytes(t))[1]) for t in texts[begin:end]]
                hashes = np.concatenate(found)
                owners = np.repeat(np.array(ids[begin:end], np.int64), [len(f) for f in found])
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(np.arange(buckets)),
                    "hashes": pa.array([packed_names(hashes[order[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    "owners": pa.array([packed_owners(owners[order[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                })

    def common(table: pa.Table) -> pa.Table:
        parts = [unpacked_names(h) for h in table.column("hashes").to_pylist()]
        owners = np.concatenate([unpacked_owners(o, len(h)) for o, h in zip(table.column("owners").to_pylist(), parts)])
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        several = np.zeros(0, bool)
        if len(first):
            several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
            several = np.repeat(several, np.diff(np.append(first, len(hashes))))
        return pa.table({"doc_id": owners[several], "hash": hashes[several]})

    found = docs.mapInArrow(find, "bucket long, hashes binary, owners binary")
    pairs = found.groupBy("bucket").applyInArrow(common, "doc_id long, hash long")
    return pairs.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def repeated_spans(anchored: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, spans``: the repeated bytes of documents given with their shared anchors."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.append(np.arange(STRETCH), -np.arange(1, BEFORE + 1))
        for batch in batches:
            ids, texts, wanted = (batch.column(c).to_pylist() for c in ("doc_id", "text", "hashes"))
            for begin, end in bounded_runs([t or "" for t in texts], RUN_CHARS // 4):
                held = []
                for doc_id, text, hashes in zip(ids[begin:end], texts[begin:end], wanted[begin:end]):
                    data = as_bytes(text)
                    place, found, first, last = anchors(data)
                    use = np.isin(found.view(np.int64), np.array(hashes, np.int64))
                    place = place[use]
                    at = place[:, None] + steps
                    suffix = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], np.uint8(PAD))
                    held.append((suffix, found[use], place - first[use], place - last[use], np.full(len(place), doc_id, np.int64), place))
                suffix, found, far, near, owner, place = map(np.concatenate, zip(*held))
                bucket = (found % np.uint64(buckets)).astype(np.int64)
                for b in np.unique(bucket):
                    mine = np.flatnonzero(bucket == b)
                    order, new, shared, rest = sorted_run(suffix[mine])
                    mine = mine[order]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([int(b)], pa.int64()), "shared": pa.array([shared.tobytes()], pa.binary()),
                        "rest": pa.array([rest], pa.binary()),
                        "reach": pa.array([np.column_stack([far[mine[new]], near[mine[new]]]).astype(np.uint8).tobytes()], pa.binary()),
                        "begins": pa.array([np.flatnonzero(new).astype(np.int32).tobytes()], pa.binary()),
                        "owners": pa.array([packed_owners(owner[mine])], pa.binary()),
                        "places": pa.array([place[mine].astype(np.int32).tobytes()], pa.binary()),
                    })

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        runs = [(unpacked(r["shared"], r["rest"]), r["shared"]) for r in rows]
        places = [np.frombuffer(r["places"], np.int32).astype(np.int64) for r in rows]
        owners = [unpacked_owners(r["owners"], len(p)) for r, p in zip(rows, places)]
        begins = [np.append(np.frombuffer(r["begins"], np.int32), len(o)) for r, o in zip(rows, owners)]
        found, group, equal = [], [], []

        def close_suffix() -> None:
            if equal:
                suffix, run, i = equal[0]
                far, near = rows[run]["reach"][2 * i], rows[run]["reach"][2 * i + 1]
                held = [(owners[r][begins[r][j] : begins[r][j + 1]], places[r][begins[r][j] : begins[r][j + 1]]) for _, r, j in equal]
                group.append((suffix, far, near, *(held[0] if len(held) == 1 else map(np.concatenate, zip(*held)))))
                equal.clear()

        for suffix, shared, run, i in merge_runs(runs):
            if shared < WIDTH:
                close_suffix()
                if shared < ANCHOR:
                    found.extend(repeats(group))
                    group.clear()
            equal.append((suffix, run, i))
        close_suffix()
        found.extend(repeats(group))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("doc_id", "begin", "end"), columns)))

    runs = anchored.mapInArrow(
        write, "bucket long, shared binary, rest binary, reach binary, begins binary, owners binary, places binary"
    )
    spans = runs.groupBy("bucket").applyInArrow(merge, "doc_id long, begin long, end long")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of documents whose text an earlier one has: one span over all of it."""
    texts = docs.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.octet_length("text").cast("long").alias("end"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    spans = F.array(F.struct(F.lit(0).cast("long").alias("begin"), "end"))
    return texts.join(first, "digest").where("doc_id > first").select("doc_id", spans.alias("spans")).distinct()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (what is left, binary).

    Documents are compared by ``doc_id``, an integer; one without an id is left as it
    is and takes nothing from others. Rows that repeat an id must repeat its text, and
    take nothing from each other. A null text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    named = docs.where("doc_id IS NOT NULL")
    copies = whole_copies(named)
    anchors_left = shared_anchors(named, buckets).join(copies, "doc_id", "left_anti")
    spans = repeated_spans(named.join(anchors_left, "doc_id"), buckets).unionByName(copies.where(F.col("spans")[0]["end"] >= STRETCH))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, keep, n, at = text.encode("utf-8", "surrogatepass"), [], 0, 0
                last = -1
                for span in sorted(spans or (), key=lambda s: s["begin"]):
                    if span["begin"] > last:
                        n += 1
                        keep.append(data[at : span["begin"]])
                    last = at = max(last, span["end"])
                left = b"".join(keep) + data[at:]
                rows.append((len(data), len(data) - len(left), n, hashlib.sha256(left).hexdigest(), left))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    unnamed = docs.where("doc_id IS NULL").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return named.join(spans, "doc_id", "left").select("doc_id", "text", "spans").union(unnamed).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document earlier documents hold already, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")
