import random

import numpy as np
import pytest
import sentencepiece

from channelstream.llm import pieces
from channelstream.llm.pieces import PieceCodec, decode_pieces, default_model, encode_texts

TEXTS = [
    None, "", " ", "  a  b ", "The quick brown fox.", "line\nbreaks\r\n\ttabs", "naïve 日本語 テキスト 🙂🙂 ok", " lead", "end   ",
    "unbroken" * 300, "ab" * 5000 + " x", "a  " * 100, "x\0y \x07", "word " * 2000, "ﬁ ½ é é", "<s> </s> <unk> <0x41>",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@pytest.fixture(scope="module")
def codec():
    with open(default_model(), "rb") as f:
        return PieceCodec(f.read())


def lists(ids, counts):
    ends = np.cumsum(counts)
    return [ids[e - c : e].tolist() for e, c in zip(ends, counts)]


def test_ids_and_texts_equal_the_library(spark, library):
    df = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3])], "doc_id long, text string").selectExpr("*", "1 AS restored")
    encoded = encode_texts(df, default_model())
    rows = encoded.collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.piece_ids == library.encode(TEXTS[r.doc_id] or ""), r.text
        assert r.restored
    for r in decode_pieces(encoded.drop("text"), default_model()).collect():
        assert r.text == (TEXTS[r.doc_id] or "")


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), default_model()).count() == 0


def test_random_words_equal_the_library(codec, library, monkeypatch):
    rng = random.Random(5)
    vocabulary = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 6000)]
    texts = ["".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    expected = library.encode(texts)
    assert lists(*codec.encode(texts)) == expected
    monkeypatch.setattr(pieces, "LONG_WORD", 3)
    monkeypatch.setattr(pieces, "INDEXED_CHARS", 500)
    codec._forget()
    assert lists(*codec.encode(texts[:300])) == expected[:300]


def test_space_mark_in_a_text_is_read_as_a_space(codec, library):
    ids, counts = codec.encode(["a▁b"])
    assert ids.tolist() == library.encode("a▁b")
    assert codec.decode(ids, counts) == ["a b"]
