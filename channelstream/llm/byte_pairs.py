"""Byte-pair encoding and decoding of texts as streams.

A byte-level BPE tokenizer first splits a text into words and then joins each word's
bytes pair by pair, in the order of its merge list. How a word begins can depend on
what follows, but only so far: each join that a later byte brings about or prevents
must come later in the merge list than the one before, and must touch it. The
longest such chain is worked out from the merge list once. It is the lookahead: a
token that ends at least so many bytes before the end of what is known is final.

``TokenStream`` takes a text in slices of any size and gives out tokens as soon as
they are final. It holds back the last word, or the lookahead of a word that does
not end, so its memory does not depend on the length of the text. ``TextStream`` goes
the other way and holds back the bytes of an unfinished character only.

Equal stretches between spaces have equal tokens. A task remembers them, up to a fixed
number of bytes.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from .tables import bounded_runs, read_table

# How byte-level tokenizers of this kind split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONGEST_CONTRACTION = 3

# The kinds of characters that make up a word of any length.
SPACES = regex.compile(r"\s*")
RUNS = (regex.compile(r"\p{L}*"), regex.compile(r"\p{N}*"), regex.compile(r"[^\s\p{L}\p{N}]*"), SPACES)

# Characters that a stream is fed at once, and the longest end of a text held back as text.
SLICE_CHARS = 1 << 16
HELD_CHARS = 1 << 12

# Bytes a task spends on remembered stretches, and what each takes besides its characters and tokens.
REMEMBERED_BYTES = 160 << 20
ENTRY_BYTES = 200

# Characters of text that are put into one batch of results.
RUN_CHARS = 4_000_000

_NEVER = 1 << 30
_SPACE_AFTER_SPACE = re.compile(r"\s |\0")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def stretches(text: str) -> list[str]:
    """``text`` cut before every space that follows another character than white space."""
    if _SPACE_AFTER_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")


class BytePairs:
    """The merge list of a ``tokenizers`` JSON text, its lookahead, and tokens of words."""

    def __init__(self, tokenizer_json: str):
        stored = json.loads(tokenizer_json)
        vocabulary = stored["model"]["vocab"]
        letters = byte_letters()
        as_byte = {c: bytes([b]) for b, c in enumerate(letters)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.rank = {vocabulary[a] << 32 | vocabulary[b]: r for r, (a, b) in reversed(list(enumerate(merges)))}
        self.joined = [vocabulary[a + b] for a, b in merges]
        self.of_byte = [vocabulary[c] for c in letters]
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens", ())}
        raw = {i: b"".join(as_byte[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        raw.update({i: token.encode() for token, i in self.special.items()})
        self.raw = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.lookahead = self._lookahead(merges, vocabulary)
        self.window = 2 * self.lookahead + max((len(self.raw[i]) for i in self.joined), default=1)
        self.remembered = Remembered(self)

    def _lookahead(self, merges: list, vocabulary: dict[str, int]) -> int:
        """Bytes spanned by the longest chain of joins, each later in the list and touching the one before."""
        first_part: dict[int, int] = {}
        reach: dict[int, int] = {}
        for (left, right), joined in zip(merges, self.joined):
            before, at = 0, vocabulary[right]
            while at is not None:
                before = max(before, reach.get(at, 0))
                at = first_part.get(at)
            left = vocabulary[left]
            reach[left] = max(reach.get(left, 0), before + len(self.raw[left]))
            first_part.setdefault(joined, left)
        return max(reach.values(), default=0)

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word known to its end, by joining the pair that comes first in the merge list until none is left."""
        tokens, rank = [self.of_byte[b] for b in word], self.rank
        ranks = [rank.get(a << 32 | b, _NEVER) for a, b in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            at = ranks.index(best)
            tokens[at : at + 2] = [self.joined[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank.get(tokens[at - 1] << 32 | tokens[at], _NEVER)
            if at < len(ranks):
                ranks[at] = rank.get(tokens[at] << 32 | tokens[at + 1], _NEVER)
        return tokens

    def settled(self, word: bytes) -> tuple[list[int], bytes]:
        """Tokens of ``word`` that are final whatever bytes follow, and the rest of it, no longer than the window."""
        out = []
        while len(word) > self.window:
            end = 0
            for token in self.merge(word[: self.window]):
                if end + len(self.raw[token]) > self.window - self.lookahead:
                    break
                out.append(token)
                end += len(self.raw[token])
            word = word[end:]
        return out, word

    def tokens(self, word: bytes) -> list[int]:
        """The tokens of a whole word of any length."""
        out, rest = self.settled(word)
        return out + self.merge(rest)


def packed(tokens: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.array(tokens, "<u4").tobytes()


class Remembered(dict):
    """Packed tokens of stretches of text and of their words, worked out when first asked for.

    When half of the memory is used, what was not asked for since the last time is forgotten.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs, self.held, self.older = pairs, 0, {}

    def __missing__(self, stretch: str) -> bytes:
        tokens = self.older.get(stretch)
        if tokens is None:
            words = WORD.findall(stretch)
            if len(words) == 1:
                tokens = packed(self.pairs.tokens(stretch.encode()))
            else:
                tokens = b"".join([self[w] for w in words])
        if len(stretch) <= HELD_CHARS:
            self.held += ENTRY_BYTES + len(stretch) + len(tokens)
            if self.held > REMEMBERED_BYTES // 2:
                self.older, self.held = self.copy(), 0
                self.clear()
            self[stretch] = tokens
        return tokens


class TokenStream:
    """Encodes one text that is fed in slices; what it returns are packed token ids."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.text = ""  # not yet split into words
        self.run = None  # the kind of characters in the word that is still going on
        self.word = b""  # what is held back of that word

    def feed(self, text: str) -> bytes:
        out, text = self._specials(self.text + text)
        started = self._started_special(text)
        body, rest = text[: len(text) - started], text[len(text) - started :]
        out.append(self._open(body))
        self.text += rest
        return b"".join(out)

    def finish(self) -> bytes:
        out, text = self._specials(self.text)
        return b"".join(out) + self._close(text)

    def _specials(self, text: str) -> tuple[list[bytes], str]:
        """Encode up to the last special token; what comes after it is left."""
        if self.pairs.split_special is None:
            return [], text
        *closed, text = self.pairs.split_special.split(text)
        out = []
        for body, special in zip(closed[::2], closed[1::2]):
            out += [self._close(body), packed([self.pairs.special[special]])]
        return out, text

    def _started_special(self, text: str) -> int:
        """How many characters at the end may be the beginning of a special token."""
        return max((k for s in self.pairs.special for k in range(1, len(s)) if text.endswith(s[:k])), default=0)

    def _close(self, text: str) -> bytes:
        """Encode ``text`` as the end of what can be one word."""
        head = b""
        if self.run is not None:
            head, text = self._go_on(text, last=True)
        self.text = ""
        return head + b"".join(map(self.pairs.remembered.__getitem__, stretches(text)))

    def _open(self, text: str) -> bytes:
        """Encode what is final of ``text``, and hold back the rest."""
        head = b""
        if self.run is not None:
            head, text = self._go_on(text, last=False)
            if self.run is not None:
                self.text = text
                return head
        cut = text.rfind(" ")
        while cut > 0 and text[cut - 1].isspace():
            cut = text.rfind(" ", 0, cut)
        if cut > 0:
            head += b"".join(map(self.pairs.remembered.__getitem__, stretches(text[:cut])))
            text = text[cut:]
        if len(text) > HELD_CHARS:
            tokens, begin = [], 0
            for word in WORD.finditer(text):
                if word.end() > len(text) - LONGEST_CONTRACTION:
                    break
                tokens += self.pairs.tokens(word.group().encode())
                begin = word.end()
            head, text = head + packed(tokens), text[begin:]
            if len(text) > HELD_CHARS:  # one word, which may go on
                self.run = next(r for r in RUNS if r.match(text, 1).end() > 1)
                more, text = self._go_on(text[1:], last=False, begun=text[:1])
                head += more
        self.text = text
        return head

    def _go_on(self, text: str, last: bool, begun: str = "") -> tuple[bytes, str]:
        """Take what belongs to the word that is going on; white space leaves its last character to a word that follows."""
        end = self.run.match(text).end()
        over = end < len(text) or last
        if self.run is SPACES and not (last and end == len(text)):
            end = max(end - 1, 0)
        tokens, self.word = self.pairs.settled(self.word + (begun + text[:end]).encode())
        if over:
            tokens += self.pairs.merge(self.word)
            self.run, self.word = None, b""
        return packed(tokens), text[end:]


class TextStream:
    """Decodes token ids that are fed in any portions."""

    def __init__(self, pairs: BytePairs):
        self.raw = pairs.raw
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, tokens: bytes, last: bool = False) -> str:
        raw = self.raw
        return self.decoder.decode(b"".join([raw[t] for t in np.frombuffer(tokens, "<u4").tolist()]), last)


def _with_column(docs: DataFrame, tokenizer_file: str, source: str, kind, convert, names: list[str], kinds: list) -> DataFrame:
    """``docs`` with columns that ``convert`` makes from the values of ``source``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(*names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(tokenizer.value)
        for batch in batches:
            values = [v or kind() for v in batch.column(batch.schema.get_field_index(source)).to_pylist()]
            for begin, end in bounded_runs(values, RUN_CHARS):
                made = zip(*(convert(pairs, v) for v in values[begin:end]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, end - begin).columns, *map(pa.array, made)], [*batch.schema.names, *names]
                )

    return docs.mapInArrow(add, StructType(docs.schema.fields + [StructField(n, k) for n, k in zip(names, kinds)]))


def encode_and_decode(pairs: BytePairs, text: str) -> tuple[bytes, str]:
    """Packed token ids of a text, and the text that they decode to."""
    encoder, decoder = TokenStream(pairs), TextStream(pairs)
    tokens, restored = [], []
    for at in range(0, len(text), SLICE_CHARS):
        tokens.append(encoder.feed(text[at : at + SLICE_CHARS]))
        restored.append(decoder.feed(tokens[-1]))
    tokens.append(encoder.finish())
    restored.append(decoder.feed(tokens[-1], last=True))
    return b"".join(tokens), "".join(restored)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``restored``, the text that they decode to.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the form in which
    training reads them. They equal those of the ``tokenizers`` library for that JSON
    file, without added special tokens, truncation or padding. A null text counts as
    empty: no ids, an empty ``restored``. Repeated rows are encoded each for itself, other
    columns are kept, and columns of the two names are replaced.
    """
    return _with_column(docs, tokenizer_file, "text", str, encode_and_decode, ["token_ids", "restored"], [BinaryType(), StringType()])


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text`` made anew from its ``token_ids`` (null: an empty text)."""
    return _with_column(
        encoded, tokenizer_file, "token_ids", bytes, lambda pairs, ids: (TextStream(pairs).feed(ids, last=True),), ["text"], [StringType()]
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the token ids of every stored document, and of what they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("restored").cast("binary"), 256).alias("decoded_sha256"),
    )
