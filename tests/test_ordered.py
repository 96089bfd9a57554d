"""Skew-spreading prefix aggregates agree with a brute-force computation."""

import random

import pytest

from channelstream.operators.ordered import dense_position, prefix_aggregate, previous_value


def make_rows(seed: int):
    rnd = random.Random(seed)
    rows = set()
    # One hot key holding most rows, a null key, and a tail of small keys.
    for _ in range(3000):
        rows.add(("hot", rnd.randrange(100000)))
    for _ in range(300):
        rows.add((None, rnd.randrange(1000)))
    for _ in range(500):
        rows.add((f"k{rnd.randrange(50)}", rnd.randrange(1000)))
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_previous_and_position(spark, partitions):
    rows = make_rows(partitions)
    df = spark.createDataFrame(rows, "k string, v bigint")
    got_prev = {(r.k, r.v): r.p for r in previous_value(df, ["k"], "v", "p", num_partitions=partitions).collect()}
    got_pos = {(r.k, r.v): r.pos for r in dense_position(df, ["k"], "v", "pos", num_partitions=partitions).collect()}
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, values in by_key.items():
        values.sort()
        for i, v in enumerate(values):
            assert got_prev[(k, v)] == (values[i - 1] if i else None)
            assert got_pos[(k, v)] == i + 1


def test_global_running_sum(spark):
    rows = [(i, i % 7) for i in range(2000)]
    df = spark.createDataFrame(rows, "o bigint, x bigint")
    got = {r.o: r.s for r in prefix_aggregate(df, [], "o", "x", "sum", "s", inclusive=True, num_partitions=5).collect()}
    total = 0
    for o, x in rows:
        total += x
        assert got[o] == total
