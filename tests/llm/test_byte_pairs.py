import hashlib
import json
import os
import random

import numpy as np
import pytest

from channelstream.llm import byte_pairs
from channelstream.llm.byte_pairs import BytePairs, TextStream, TokenStream, decode_tokens, document_tokens, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    None, "", " ", "   ", "a", "plain words, here", "two  spaces and\n a line\n\n  end  ", "tab\t x  y  z",
    "<|endoftext|> inside  <|endoftext|>text<|endof", "don't we'll I'M 12345 67", "naïve 日本語 テキスト 🙂 ok", "x\0 y\x1c z\x85 w",
    "word " * 3000, "unbroken" * 9000, "a" * 3000 + " " * 9000 + "b", "line\n" * 900, "-" * 70000 + "'s",
]

# Made up so that words go on over the cuts of a stream in every way.
FRAGMENTS = [" ", "  ", "\n", "'", "'r", "e", "re", "<|endoftext|>", "<|", "endoftext", "|>", "日本", "é", "-" * 50, "=" * 900, " " * 900,
             "abab" * 300, "1234", "x" * 40, "\t", "'s", "\x1c", "\x85", "ing" * 350, "\r\n", "the", " of"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def pairs():
    with open(FILE, encoding="utf-8") as f:
        return BytePairs(f.read())


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokenizer):
    rows = list(enumerate(TEXTS)) + [(3, "   "), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS token_ids", "7 AS kept")
    encoded = encode_texts(df, FILE)
    got = encoded.collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert (r.restored, r.kept) == (r.text or "", 7)
    again = decode_tokens(encoded.drop("restored"), FILE).collect()
    assert sorted(r.text for r in again) == sorted(text or "" for _, text in rows)


def test_tokens_do_not_depend_on_how_a_text_is_fed(monkeypatch, pairs, tokenizer):
    monkeypatch.setattr(byte_pairs, "HELD_CHARS", 20)
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 40)))
        stream, out, at = TokenStream(pairs), [], 0
        while at < len(text):
            step = rng.choice([1, 3, 17, 200, 2000])
            out.append(stream.feed(text[at : at + step]))
            assert len(stream.text) <= 20 + 2000 and len(stream.word) <= pairs.window
            at += step
        out.append(stream.finish())
        assert np.frombuffer(b"".join(out), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_lookahead_of_a_small_merge_list():
    # Made up: whether "ab" is joined decides over "xab", so "x" is open until two more bytes are known.
    letters = byte_pairs.byte_letters()
    vocabulary = {c: i for i, c in enumerate(letters)} | {"bc": 256, "ab": 257, "xa": 258}
    stored = {"model": {"vocab": vocabulary, "merges": ["b c", "a b", "x a"]}}
    small = BytePairs(json.dumps(stored))
    assert small.lookahead == 3
    assert [small.merge(w) for w in (b"xab", b"xabc")] == [[ord("x"), 257], [258, 256]]


def test_decoder_holds_back_unfinished_characters(pairs):
    tokens = byte_pairs.packed([pairs.of_byte[b] for b in "é🙂".encode()])
    stream = TextStream(pairs)
    parts = [stream.feed(tokens[i : i + 4]) for i in range(0, len(tokens), 4)]
    assert parts == ["", "é", "", "", "", "🙂"]
    assert stream.feed(tokens[:4], last=True) == "�"


def test_stored_documents(spark, tokenizer):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_tokens(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
