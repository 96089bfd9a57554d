import random

import pytest

from channelstream.llm import near_duplicates as nd
from channelstream.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def brute_force(rows):
    """class_id and n_links of each row, from all pairs."""
    sets = [shingles(t) for _, t in rows]
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    linked = [[j for j in range(len(rows)) if j != i and near(sets[i], sets[j])] for i in range(len(rows))]
    label = [i for i, _ in rows]
    for _ in rows:
        label = [min([label[i]] + [label[j] for j in linked[i]]) for i in range(len(rows))]
    return sorted((rows[i][0], label[i], len(linked[i])) for i in range(len(rows)))


def made_rows():
    """Families of texts with more and more words changed, and odd texts."""
    rng, rows = random.Random(3), []
    vocabulary = [f"w{i}" for i in range(3000)]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice((12, 60, 300)))
        for _ in range(12):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(changed))
    chain = rng.choices(vocabulary, k=200)
    rows += [" ".join(chain[i * 8 : i * 8 + 120]) for i in range(8)]  # each near the next, the ends far apart
    rows += [None, "", " \n ", "one", "ONE", "one two three four", "one two  three\nfour", "a " * 4000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block_texts", [400, 3])
def test_equals_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block_texts)
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS content", "1 AS component")
    assert sorted(map(tuple, nd.find_near_duplicates(df).collect())) == brute_force(rows)


def test_repeated_and_empty(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "x y z")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_links) for r in nd.find_near_duplicates(df).collect())
    assert got == [("1", 0), ("1", 1), ("1", 1), ("None", 0)]
    assert nd.find_near_duplicates(df.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    least = nd.least_agreements()
    assert least[20] < 10 and least[nd.VALUES] < 0.8 * nd.VALUES


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
