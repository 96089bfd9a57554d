from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelstream.llm.mixing import WEIGHT_PARTS, block_order, mix


@given(st.dictionaries(st.text("abcdefgh", min_size=1, max_size=2), st.integers(1, 40), min_size=1, max_size=9))
@settings(max_examples=150, deadline=None)
def test_every_prefix_is_within_a_block_of_the_weights(blocks):
    total, used = sum(blocks.values()), Counter()
    for slot, (source, j) in enumerate(block_order(blocks, blocks), 1):
        assert used[source] == j
        used[source] += 1
        assert all(abs(used[s] - slot * m / total) < 1 for s, m in blocks.items())
    assert used == blocks


@given(st.lists(st.tuples(st.integers(1, 60), st.integers(1, 1000)), min_size=1, max_size=9))
@settings(max_examples=150, deadline=None)
def test_sources_that_run_out_leave_their_share_to_the_others(sources):
    blocks, weights = ({str(i): x[k] for i, x in enumerate(sources)} for k in (0, 1))
    flow, used = {s: Fraction(0) for s in blocks}, Counter()
    for source, j in block_order(blocks, weights):
        assert used[source] == j
        used[source] += 1
        left = Fraction(1)
        while left:  # the exact flow of one slot, in steps between which no source runs out
            open_ = [s for s in blocks if flow[s] < blocks[s]]
            total = sum(weights[s] for s in open_)
            step = min(left, *((blocks[s] - flow[s]) * total / weights[s] for s in open_))
            for s in open_:
                flow[s] += step * weights[s] / total
            left -= step
        assert all(abs(used[s] - flow[s]) < 1 for s in blocks)
    assert used == blocks


def test_small_weights_hold_over_many_blocks():
    weights, used = {"rare": WEIGHT_PARTS // 1000, "common": WEIGHT_PARTS - WEIGHT_PARTS // 1000}, Counter()
    for n, (source, _) in enumerate(block_order({"rare": 10_000, "common": 10_000_000}, weights), 1):
        used[source] += 1
        assert abs(used["rare"] - n / 1000) < 1.001
        if n == 50_000:
            break


def test_many_sources(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "'some text' AS text", "concat('s', id % 1500) AS source")
    rows = mix(df).collect()
    assert len(rows) == 3000 and {r.slot for r in rows} == set(range(1500))


@pytest.fixture(scope="module")
def docs(spark):
    text = "x" * 100
    rows = [(i, text, "big" if i % 4 else ("small" if i % 8 else None)) for i in range(8000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", F.lit("old"))


def test_all_documents_are_used_once_and_to_weight(docs):
    rows = mix(docs, {"big": 1, "small": 1, None: 2}, block_bytes=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(8000))
    owner = {}
    for r in rows:
        assert owner.setdefault(r.slot, (r.source, r.source_block)) == (r.source, r.source_block)
    assert len(set(owner.values())) == len(owner)
    used = Counter()
    for n, slot in enumerate(sorted(owner), 1):
        used[owner[slot][0]] += 1
        if n <= 2000:  # then the first source runs out
            assert all(abs(used[s] - n * w) < 1 for s, w in (("big", 0.25), ("small", 0.25), (None, 0.5)))
    for source in ("big", "small", None):  # a source's blocks keep their order
        blocks = [owner[slot][1] for slot in sorted(owner) if owner[slot][0] == source]
        assert blocks == sorted(blocks)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", None), (3, "y" * 500_000, "a"), (None, "z", "b"), (4, "z", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix(df, block_bytes=1000).count() == len(rows)
    assert mix(df.limit(0)).count() == 0
