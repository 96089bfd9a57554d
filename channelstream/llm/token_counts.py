"""Exact token counts of whole texts, huge documents included.

A byte-level BPE tokenizer never joins a character that is no white space with a
space that follows it: such a place is a token boundary whatever surrounds it,
and the tokens on either side do not depend on the other.

A huge document is encoded in overlapping chunks, with offsets. Neighbouring chunks
are spliced at the first boundary in their overlap that both encodings share and
that is stable in the sense above; each chunk counts for its tokens between its two
splices. Where the overlap holds no such boundary, it is widened until it does or
the text ends.

A text that fits one chunk needs no splice. It is cut at its stable boundaries, and
each distinct piece is encoded once in a task, since most come up again.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

# Longer documents are encoded in chunks of so many characters, which overlap by so many at first.
CHUNK_CHARS = 20_000
OVERLAP_CHARS = 256

# Distinct pieces whose counts a task remembers (about 150 bytes each).
REMEMBERED_PIECES = 1_000_000

TOKEN_LIMIT = 1024

_LOOSE_SPACE = re.compile(r"\s |\0")
_STABLE = re.compile(r"(?<=\S)(?= )")


def stable_pieces(text: str) -> list[str]:
    """``text`` cut before every space that follows a character that is no white space."""
    if _LOOSE_SPACE.search(text):
        return _STABLE.split(text)
    return text.replace(" ", "\0 ").split("\0")


class TokenCounter:
    """Counts tokens of texts with a ``tokenizers`` tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def starts(self, text: str, begin: int, end: int) -> list[int]:
        """Where in ``text`` the tokens start when only this stretch of it is encoded."""
        return [begin + start for start, _ in self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets]

    def chunks(self, text: str) -> Iterator[tuple[int, int]]:
        """Each chunk's end at its splice and the number of its tokens between its splices."""
        spliced, begin, overlap = 0, 0, self.overlap
        here = self.starts(text, 0, self.chunk + overlap)
        while begin + self.chunk + overlap < len(text):
            cut = begin + self.chunk
            ahead = self.starts(text, cut, cut + self.chunk + overlap)
            common = set(ahead).intersection(here[bisect_right(here, max(cut, spliced)) :])
            stable = [p for p in common if text[p] == " " and not text[p - 1].isspace()]
            if stable:
                end = min(stable)
                yield end, bisect_left(here, end) - bisect_left(here, spliced)
                spliced, begin, here = end, cut, ahead
            else:
                overlap *= 2
                here = self.starts(text, begin, cut + overlap)
        yield len(text), len(here) - bisect_left(here, spliced)

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        out = []
        for text in texts:
            if len(text) > self.chunk:
                out.append(sum(n for _, n in self.chunks(text)))
                continue
            pieces = stable_pieces(text)
            new = [p for p in set(pieces) if p not in self.known]
            if len(self.known) + len(new) > REMEMBERED_PIECES:
                self.known.clear()
                new = list(set(pieces))
            if new:
                encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                self.known.update(zip(new, map(len, encoded)))
            out.append(sum(map(self.known.__getitem__, pieces)))
        return out


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Counts are those of the tokenizer in ``tokenizer_file`` (a ``tokenizers``
    JSON file on the driver), without added special tokens, truncation or
    padding. A null text counts as empty: no bytes, no tokens. Repeated rows are
    counted each for itself, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n_tokens = counter.counts(texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in n_tokens], pa.bool_()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all stored documents under the byte-level BPE vocabulary."""
    return count_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
