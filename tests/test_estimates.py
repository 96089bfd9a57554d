"""Approximate reports stay within their stated bounds against exact brute force."""

import math

from pyspark.sql import functions as F

from channelstream.operators import activity
from channelstream.sources.log import read_table

from .conftest import data_dir


def test_distinct_publishers_approx_bound(spark):
    log = read_table(spark, data_dir("sf0.01"), "channel_log")
    exact = {r.channel: r.n_publishers for r in activity.distinct_publishers(log).collect()}
    for r in activity.distinct_publishers_approx(log).collect():
        true = exact[r.channel]
        assert abs(r.n_publishers_est - true) <= (1 if true < 20 else 0.05 * true)


def test_latency_percentiles_rank_bound(spark):
    log = read_table(spark, data_dir("odd"), "channel_log")
    delays = {}
    rows = log.select("channel", (activity.delay_micros() / 1000.0).alias("d")).collect()
    for r in rows:
        delays.setdefault(r.channel, []).append(r.d)
    for r in activity.latency_percentiles(log).collect():
        values = sorted(delays[r.channel])
        n = len(values)
        for q, got in ((0.5, r.p50_delay_ms), (0.99, r.p99_delay_ms)):
            lo = max(math.floor((q - 0.01) * n), 1)
            hi = min(math.ceil((q + 0.01) * n), n)
            assert values[lo - 1] <= got <= values[hi - 1]


def test_heavy_publishers_bounds(spark):
    log = read_table(spark, data_dir("odd"), "channel_log")
    n = log.count()
    counts = {r.publisher: r["count"] for r in log.where("publisher IS NOT NULL").groupBy("publisher").count().collect()}
    got = {r.publisher: r.n_messages_est for r in activity.heavy_publishers(log).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_payload_kinds_partition_rows(spark):
    log = read_table(spark, data_dir("odd"), "channel_log")
    kinds = activity.payload_kinds(log)
    totals = kinds.select((F.col("n_null") + F.col("n_empty") + F.col("n_json_object") + F.col("n_other")).alias("t"),
                          "channel")
    per_channel = {r.channel: r["count"] for r in log.groupBy("channel").count().collect()}
    assert {r.channel: r.t for r in totals.collect()} == per_channel


def test_payload_kinds_against_brute_force(spark):
    import json
    from collections import defaultdict

    def reject(name):
        raise ValueError(name)

    def kind(text):
        if text is None:
            return "n_null"
        if text == "":
            return "n_empty"
        try:
            value = json.loads(text, parse_constant=reject)
        except ValueError:
            return "n_other"
        return "n_json_object" if isinstance(value, dict) else "n_other"

    log = read_table(spark, data_dir("odd"), "channel_log")
    expected = defaultdict(lambda: {"n_null": 0, "n_empty": 0, "n_json_object": 0, "n_other": 0})
    for r in log.select("channel", "payload").collect():
        expected[r.channel][kind(r.payload)] += 1
    got = {r.channel: {k: r[k] for k in ("n_null", "n_empty", "n_json_object", "n_other")}
           for r in activity.payload_kinds(log).collect()}
    assert got == dict(expected)
