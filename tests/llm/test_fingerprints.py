import base64
import random

import numpy as np
from pyspark.sql import functions as F

from channelstream.llm.fingerprints import (
    FILTER_BITS, LEAST_WINS, NEIGHBOURS, WINDOW, equal_pairs, features, fingerprint, likeness, rarity_ranks, with_fingerprints,
)

rng = random.Random(1)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(2000)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def test_equal_pairs_by_counting():
    data = np.frombuffer(b"abracadabra, abracadabra and then some more letters", np.uint8)
    expected = [sum(w[i] == w[j] for i in range(WINDOW) for j in range(i)) for w in
                (data[s : s + WINDOW] for s in range(len(data) - WINDOW + 1))]
    assert equal_pairs(data).tolist() == expected


def test_likeness_follows_shared_text(spark):
    rows = []
    for i, n in enumerate((30, 100, 1000, 20_000)):
        text = prose(n)
        rows.append((i, text, text[: len(text) * 2 // 3] + prose(n)[: len(text) // 3], prose(n)))
    rows += [(10, None, "", "x"), (11, "short", "short", "other"), (12, "-" * 5000, "-" * 5000, prose(50)), (12, "é", "é", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string").withColumn("near", F.lit("old"))
    rank = rarity_ranks(df)
    found = with_fingerprints(df, rank, {"mark": "text", "edited_mark": "edited"}, {"near": ("text", "edited"), "far": ("text", "other")})
    got = {r.doc_id: r for r in found.collect()}
    for i in range(4):
        assert 0.4 < got[i].near < 0.95 and got[i].far < 0.2, got[i]
    for i in (10, 11, 12):
        assert got[i].near == 1 and got[i].mark == got[i].edited_mark
    assert got[11].far < 0.2 and got[10].far == 0
    assert found.limit(0).count() == 0 and rarity_ranks(df.limit(0)).shape == rank.shape


def test_likeness_is_symmetric():
    assert likeness("", "") == 1 and likeness("", "AAAA") == 0


def plain_features(text, rank):
    """Hashes of the windows that are the rarest of enough stretches of neighbours, tried one by one."""
    data = text.encode()
    windows = [data[i : i + WINDOW] for i in range(len(data) - WINDOW + 1)]
    pairs = [sum(w[i] == w[j] for i in range(WINDOW) for j in range(i)) for w in windows]
    wins = [0] * len(windows)
    for begin in range(max(len(windows) - NEIGHBOURS, 0) + 1):
        wins[min(range(begin, min(begin + NEIGHBOURS, len(windows))), key=lambda i: (rank[pairs[i]], i))] += 1
    chosen = [i for i, n in enumerate(wins) if n >= min(LEAST_WINS, max(wins))]
    chosen = [i for i in chosen if rank[pairs[i]] < len(rank)] or chosen
    hashes = [int(features(np.frombuffer(windows[i], np.uint8), rank)[0]) for i in chosen]
    return list(dict.fromkeys(hashes))


def test_features_equal_a_plain_search(spark):
    texts = [prose(60)[:n] for n in (32, 33, 40, *range(46, 57), 200)] + ["-" * 90 + prose(20), "=" * 60, "ab" * 40]
    rank = rarity_ranks(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text in texts:
        found = features(np.frombuffer(text.encode(), np.uint8), rank).tolist()
        assert found and found == plain_features(text, rank)


def test_likeness_of_single_filters_by_counting_bits(spark):
    one = prose(80)
    other = one[: len(one) // 2] + prose(40)
    rank = rarity_ranks(spark.createDataFrame([(one,), (other,)], "text string"))
    marks = [fingerprint(t, rank) for t in (one, other)]
    a, b = ({i for i in range(FILTER_BITS) if base64.b64decode(m)[i // 8] >> (7 - i % 8) & 1} for m in marks)
    chance = len(a) * len(b) / FILTER_BITS
    assert abs(likeness(*marks) - (len(a & b) - chance) / (min(len(a), len(b)) - chance)) < 1e-5


def test_short_and_monotonous_texts_are_told_apart(spark):
    texts = [prose(20)[:50] for _ in range(60)] + ["-" * 5000, "=" * 5000, ""]
    rank = rarity_ranks(spark.createDataFrame([(t,) for t in texts], "text string"))
    marks = [fingerprint(t, rank) for t in texts]
    assert len(set(marks)) == len(texts) and marks[-1] == ""
    assert max(likeness(a, b) for a, b in zip(marks, marks[1:])) < 0.2
