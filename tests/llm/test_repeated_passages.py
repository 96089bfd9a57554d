import hashlib
import random

import pytest

from channelstream.llm import repeated_passages as rp


def brute_force(rows):
    """Expected results from a table of all 50-byte strings."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for doc_id, data in texts:
        for s in range(len(data) - 49):
            key = data[s : s + 50]
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first[data[s : s + 50]] < doc_id:
                gone[s : s + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(data, gone) if not g)
        n_spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), len(data) - len(left), n_spans, hashlib.sha256(left).hexdigest()))
    return sorted(out)


def made_rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.randint(8, 60)) for _ in range(12)] + ["-" * 70, "ab" * 60, "x" * 49, "y" * 50]
    texts = []
    for _ in range(70):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts += [prose(rng.randint(0, 40)), rng.choice(passages)[rng.randint(0, 9) :]]
        texts.append("".join(parts))
    texts += [texts[3], texts[3], texts[5] + "!", texts[9][:200] + "#" + texts[9][201:], None, "", "z" * 30_000, "z" * 30_000]
    rng.shuffle(texts)
    return [(i * 3 - 40, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("bucket_bytes, run_chars", [(32 << 20, 8_000_000), (4000, 4000)])
def test_equals_brute_force(spark, monkeypatch, bucket_bytes, run_chars):
    monkeypatch.setattr(rp, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(rp, "RUN_CHARS", run_chars)
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS spans", "1 AS hashes").repartition(5)
    got = rp.remove_repeated_passages(df).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_odd_ids_and_empty_table(spark):
    text = "the same long text in every one of these rows, and more than fifty bytes"
    df = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in rp.remove_repeated_passages(df).collect())
    assert got == [("2", 0), ("2", 0), ("3", len(text)), ("None", 0)]
    assert rp.remove_repeated_passages(df.limit(0)).count() == 0


def test_merge_yields_sorted_suffixes_with_their_shared_prefixes():
    rng = random.Random(2)
    suffixes = [bytes(rng.choices(b"ab", k=9)).ljust(rp.WIDTH, b"a") for _ in range(300)]
    runs, common = [], lambda x, y: next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), rp.WIDTH)
    for k in range(7):
        part = sorted(suffixes[k::7]) if k != 3 else []
        runs.append((part, bytes([0, *map(common, part, part[1:])][: len(part)])))
    merged = [(s, n) for s, n, _, _ in rp.merge_runs(runs)]
    expected = sorted(s for part, _ in runs for s in part)
    assert merged == list(zip(expected, [0, *map(common, expected, expected[1:])]))
