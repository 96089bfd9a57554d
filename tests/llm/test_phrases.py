import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from channelstream.llm import phrases
from channelstream.llm.phrases import _texts, collocations, document_collocations, merged

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_hand(rows, reported=2000, least=10):
    """The same report from plain counting."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = {}
        for phrase, a in count.items():
            words = phrase.split(" ")
            if len(words) > 1 and a >= least:
                found[phrase] = min(
                    (1_000_000 * a * a // (count[" ".join(words[:k])] * count[" ".join(words[k:])]), k) for k in range(1, len(words))
                )
        longer = [p for p in found if p.count(" ") == 2]
        covered = Counter()
        for p in longer:
            for inner in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]):
                covered[inner] = max(covered[inner], count[p])
        kept = [p for p in found if 100 * covered[p] < 50 * count[p]]
        kept.sort(key=lambda p: (-found[p][0], -count[p], p.encode()))
        for rank, p in enumerate(kept[:reported], 1):
            words, (score, k) = p.split(" "), found[p]
            out.append((lang, rank, p, count[p], count[" ".join(words[:k])], count[" ".join(words[k:])], totals[lang], score))
    return sorted(out)


def test_report_equals_plain_counting(spark):
    rng = random.Random(4)
    words = ["New", "york", "city", "of", "the", "été", "Éa", "x\0", "naïve", "12", "-"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\r", ""]) for _ in range(rng.randint(0, 90))),
             rng.choice(["en", "en", "en", None, "und", "fr"])) for _ in range(300)]
    rows += [("big apple pie", "en")] * 12 + [(None, "en"), ("", None), ("   ", "de"), ("a" * 70000 + " end", "fr")]
    df = spark.createDataFrame([(i, t, lang, 1) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, rank int")
    got = collocations(df.repartition(5))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == by_hand(rows)
    assert sorted(map(tuple, collocations(df, reported=3, least=20).collect())) == by_hand(rows, 3, 20)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_documents(spark, folder, monkeypatch):
    monkeypatch.setattr(phrases, "PART_BYTES", 100_000)
    monkeypatch.setattr(phrases, "RUN_CHARS", 50_000)
    monkeypatch.setattr(phrases, "COUNTED_CHARS", 20_000)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, document_collocations(spark, folder).collect())) == by_hand(rows)


def test_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(1)
    grams = np.concatenate([np.repeat(np.arange(50), 12), np.arange(100, 4000)]).astype(np.uint64)
    rng.shuffle(grams)
    capacity = len(grams) // 10 + 1
    held, counts, lowered = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for part in np.array_split(grams, 40):
        held, counts, less = merged([held, part], [counts, np.ones(len(part), np.int64)], capacity)
        lowered += less
        assert len(held) <= capacity
    assert lowered < 10
    assert set(range(50)) <= set(held[counts + lowered >= 10].tolist())


def test_texts_are_taken_in_bounded_runs():
    batch = pa.RecordBatch.from_pydict({"text": ["some words"] * 50 + [None], "lang": ["en"] * 51})
    runs = list(_texts(iter([batch]), 100))
    assert [len(run.begin) for run in runs] == [20] * 5
    assert all(len(run.raw) <= 100 + 11 for run in runs)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
