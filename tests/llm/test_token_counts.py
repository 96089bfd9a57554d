import os

import pytest

from channelstream.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    None, "", " ", "   ", "a", "plain words, here", "two  spaces and\n a line\n\n  end  ", "tab\t x  y  z",
    "<|endoftext|> inside <|endoftext|>text", "don't we'll I'M 12345 67", "naïve 日本語 テキスト 🙂 ok", "x\0 y\x1c z\x85 w",
    "word " * 3000, "unbroken" * 2000, "a" * 3000 + " " * 3000 + "b", "line\n" * 900,
]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_counts_equal_the_library(spark, tokenizer):
    df = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, "   ")], "doc_id long, text string").selectExpr(
        "*", "'x' AS n_tokens"
    )
    rows = count_tokens(df, FILE, limit=100).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), expected, expected > 100)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(1, 1), (7, 3), (50, 8), (400, 16)])
def test_huge_texts_are_counted_from_spliced_chunks(tokenizer, chunk, overlap):
    with open(FILE, encoding="utf-8") as f:
        counter = TokenCounter(f.read(), chunk=chunk, overlap=overlap)
    texts = [t[:1500] for t in TEXTS if t and len(t) > chunk]
    for text in texts:
        begin = 0
        for end, n in counter.chunks(text):  # each chunk's own tokens, between its splices
            assert n == len(tokenizer.encode(text[begin:end], add_special_tokens=False))
            begin = end
        assert begin == len(text)
    assert counter.counts(texts) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert not counter.known  # no count came from pieces


def test_overlap_widens_until_encodings_agree(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        counter = TokenCounter(f.read(), chunk=100, overlap=2)
    text = "many short words " * 20 + "unbroken" * 100 + " and more words " * 20
    chunks = list(counter.chunks(text))
    assert len(chunks) > 2 and max(b - a for (a, _), (b, _) in zip(chunks, chunks[1:])) >= 800
    assert sum(n for _, n in chunks) == len(tokenizer.encode(text, add_special_tokens=False))
