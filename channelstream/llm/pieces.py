"""SentencePiece (BPE) encoding and decoding of whole texts.

No piece of such a model holds a word's character before a space mark, so a text
falls apart into words that lead with their space marks, and equal words have
equal encodings. A task encodes each distinct word once, in bulk:

1. the new words of a batch are laid end to end and all positions sorted by what
   follows them (a suffix array, as deep as the longest piece);
2. every piece of the vocabulary is found in it by binary search, all pieces at
   once; the range of each piece holds all its occurrences;
3. the occurrences become edges over the text, arranged by position, and are
   relaxed: each word takes its best-ranked edge that spans two neighbouring
   pieces until none is left. This is what byte-pair models of SentencePiece do.

Characters that the vocabulary lacks become byte pieces.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from .tables import bounded_runs, read_table

SPACE = "▁"

# Distinct words a task remembers, and characters indexed at once.
REMEMBERED_WORDS = 1_000_000
INDEXED_CHARS = 1_000_000

# Characters of text whose pieces are assembled at once.
ASSEMBLED_CHARS = 4_000_000

# Words longer than this are relaxed one by one with a heap.
LONG_WORD = 256

_NO_EDGE = np.uint16(65535)
_BOUNDARY = 0x110000  # no character has this code
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


def words(text: str) -> list[str]:
    """A text's words, each without the first of its leading space marks."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in _WORD.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` sorted by the ``depth`` codes from each on."""
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < depth:
        later = np.zeros_like(rank)
        later[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(codes) + 2) + later, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return np.argsort(rank, kind="stable")


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece BPE model (serialized)."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = processor.get_piece_size()
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(n)]
        as_byte = [processor.is_byte(i) for i in range(n)]
        text = [processor.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(n) if not special[i] and not as_byte[i]]
        self.char_ids = {ord(text[i]): i for i in plain if len(text[i]) == 1}
        merged = sorted((i for i in plain if len(text[i]) > 1), key=lambda i: (-processor.get_score(i), i))
        self.rank_ids = np.array(merged)
        self.lengths = np.array([len(text[i]) for i in merged])
        self.depth = int(self.lengths.max())
        self.pieces = np.zeros((len(merged), self.depth), np.uint32)
        for row, i in enumerate(merged):
            self.pieces[row, : len(text[i])] = [ord(c) for c in text[i]]
        raw = [b"" if special[i] else bytes([int(text[i][3:5], 16)]) if as_byte[i]
               else text[i].replace(SPACE, " ").encode() for i in range(n)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw])
        self.raw_begin = np.cumsum(self.raw_size) - self.raw_size
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begin, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _bounds(self, codes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every piece, the range of ``order`` whose suffixes begin with it."""
        inside = np.arange(self.depth) < self.lengths[:, None]
        bounds = []
        for after in (False, True):
            low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(order))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(order) - 1)
                suffix = codes[order[middle][:, None] + np.arange(self.depth)]
                differs = (suffix != self.pieces) & inside
                at = differs.argmax(axis=1)[:, None]
                less = np.take_along_axis(suffix, at, 1)[:, 0] < np.take_along_axis(self.pieces, at, 1)[:, 0]
                right = np.where(differs.any(axis=1), less, after) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            bounds.append(low)
        return bounds[0], bounds[1]

    def _edges(self, codes: np.ndarray) -> np.ndarray:
        """``[position, length]`` -> rank of the piece that covers those characters."""
        padded = np.concatenate([codes, np.full(self.depth, _BOUNDARY, np.uint32)])
        order = suffix_order(codes, self.depth)
        low, high = self._bounds(padded, order)
        count = high - low
        rank = np.repeat(np.arange(len(count)), count)
        position = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        edges = np.full((len(codes), self.depth + 1), _NO_EDGE)
        edges[position, self.lengths[rank]] = rank
        return edges

    def _relax_long(self, edges: np.ndarray, begin: int, end: int) -> list[int]:
        """Where the pieces of one long word begin."""
        following, previous = list(range(1, end - begin + 1)), list(range(-1, end - begin - 1))
        n, heap = end - begin, []

        def offer(left: int) -> None:
            middle = following[left]
            if middle < n and following[middle] - left <= self.depth:
                rank = edges[begin + left, following[middle] - left]
                if rank != _NO_EDGE:
                    heapq.heappush(heap, (int(rank), left, middle, following[middle]))

        for left in range(n):
            offer(left)
        while heap:
            _, left, middle, right = heapq.heappop(heap)
            if following[left] != middle or following[middle] != right:
                continue
            following[left], following[middle] = right, -1
            if right < n:
                previous[right] = left
            offer(left)
            if previous[left] >= 0:
                offer(previous[left])
        starts, at = [], 0
        while at < n:
            starts.append(begin + at)
            at = following[at]
        return starts

    def _relax(self, edges: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the pieces of all words begin, in order."""
        short = end - begin <= LONG_WORD
        done = [np.array(self._relax_long(edges, b, e)) for b, e in zip(begin[~short], end[~short])]
        size = (end - begin)[short]
        word = np.repeat(np.arange(len(size)), size)
        left = np.repeat(begin[short] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        right = left + 1
        while len(left):
            length = np.append(right[1:], 0) - left
            pair = np.append(word[1:] == word[:-1], False) & (length <= self.depth)
            rank = np.where(pair, edges[left, np.where(pair, length, 0)], _NO_EDGE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, first)
            per_word = np.diff(np.append(first, len(word)))
            open_ = np.repeat(best != _NO_EDGE, per_word)
            done.append(left[~open_])
            at = np.flatnonzero(open_ & (rank == np.repeat(best, per_word)))
            at = at[np.append(True, word[at][1:] != word[at][:-1])] if len(at) else at
            right[at] = right[at + 1]
            open_[at + 1] = False
            word, left, right = word[open_], left[open_], right[open_]
        return np.sort(np.concatenate(done)) if done else np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode words and remember them."""
        texts = [SPACE + w for w in new]
        size = np.array([len(t) for t in texts])
        codes = np.frombuffer("\0".join(texts).encode("utf-32-le", "surrogatepass") + bytes(4), np.uint32).copy()
        end = np.cumsum(size + 1) - 1
        begin = end - size
        codes[end] = _BOUNDARY
        edges = self._edges(codes)
        starts = self._relax(edges, begin, end)
        word = np.searchsorted(end, starts, "right")
        stops = np.minimum(np.append(starts[1:], len(codes)), end[word])
        length = stops - starts
        ids = np.where(length > 1, self.rank_ids[np.minimum(edges[starts, length], len(self.rank_ids) - 1)], -1)
        single = np.flatnonzero(length == 1)
        kinds, which = np.unique(codes[starts[single]], return_inverse=True)
        ids[single] = np.array([self.char_ids.get(int(c), -1) for c in kinds], np.int64)[which]
        parts = np.ones(len(ids), np.int64)
        missing = np.flatnonzero(ids < 0)
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in codes[starts[missing]]]
        parts[missing] = [len(s) for s in spelled]
        first = np.cumsum(parts) - parts
        ids = np.repeat(ids, parts)
        for at, s in zip(first[missing], spelled):
            ids[at : at + len(s)] = self.byte_ids[list(s)]
        per_word = np.bincount(word, weights=parts, minlength=len(new)).astype(np.int64)
        self.known.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.begin = np.append(self.begin, len(self.ids) + np.cumsum(per_word) - per_word)
        self.size = np.append(self.size, per_word)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of ids of each text."""
        split = [words(t) for t in texts]
        distinct = set().union(*split)
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = list(distinct)
        held, chars = [], 0
        for w in new:
            held.append(w)
            chars += len(w) + 2
            if chars >= INDEXED_CHARS:
                self._learn(held)
                held, chars = [], 0
        if held:
            self._learn(held)
        at = np.fromiter((self.known[w] for ws in split for w in ws), np.int64, sum(map(len, split)))
        size = self.size[at]
        ids = self.ids[np.repeat(self.begin[at] - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        ends = np.append(0, np.cumsum(size))[np.cumsum([len(ws) for ws in split])] if texts else np.zeros(0, np.int64)
        return ids, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive runs of piece ids."""
        size = self.raw_size[ids]
        raw = self.raw[np.repeat(self.raw_begin[ids] - (np.cumsum(size) - size), size) + np.arange(size.sum())].tobytes()
        ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(counts))]
        texts = (raw[b:e].decode("utf-8", "replace") for b, e in zip(ends[:-1], ends[1:]))
        return [t[1:] if t[:1] == " " else t for t in texts]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int) and ``restored``.

    ``restored`` tells whether decoding the ids gives the text again; it does
    unless the text holds the space mark itself. A null text has no ids (an empty
    array), as an empty one. Columns of these names in ``docs`` are replaced;
    every row is encoded for itself.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop("piece_ids", "restored")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            for begin, end in bounded_runs(texts, ASSEMBLED_CHARS):
                ids, counts = codec.encode(texts[begin:end])
                restored = [a == b for a, b in zip(codec.decode(ids, counts), texts[begin:end])]
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, end - begin).columns, pa.ListArray.from_arrays(offsets, pa.array(ids)),
                     pa.array(restored, pa.bool_())],
                    [*batch.schema.names, "piece_ids", "restored"],
                )

    schema = StructType(docs.schema.fields + [
        StructField("piece_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())
    ])
    return docs.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text`` made anew from its ``piece_ids`` (null: an empty text)."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("piece_ids"))
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType(encoded.schema.fields + [StructField("text", StringType())]))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all stored documents, each checked by decoding it again."""
    return encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), default_model()).drop("text")
