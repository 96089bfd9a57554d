"""Fleets of sources, groups that change, keys by source: small inputs with results worked out by hand."""

import pytest
from channelstream.session import work_dir
from channelstream.sources.log import read_messages
from channelstream.streaming.groups import read_received, start_group_subscription, store_membership

MESSAGE = "channel string, timetoken bigint, publisher string, payload string, subscription string, received_at timestamp"
SOURCES = [(1, "one", "a"), (1, "one", "b"), (2, "two", "a"), (3, "idle", "z")]


def arrive(spark, path, messages):
    rows = [(channel, token, "p", f"{channel}{token}", None, None) for channel, token in messages]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(path)


def test_membership_takes_effect_without_a_restart(spark):
    run = work_dir(spark, "test-changing")
    members = lambda *rows: spark.createDataFrame(rows, "group_name string, channel string")
    store_membership(members(("g", "a"), ("g", "a"), ("g", None)), f"{run}/members", 1)
    arrive(spark, f"{run}/log", [("a", 1), ("b", 2)])
    query = start_group_subscription(
        read_messages(spark, f"{run}/log", streaming=True), f"{run}/members", f"{run}/sink", f"{run}/checkpoint", "1 second")
    try:
        query.processAllAvailable()
        store_membership(members(("g", "b"), ("h", "b")), f"{run}/members", 2)
        arrive(spark, f"{run}/log", [("a", 3), ("b", 4)])
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r.channel, r.timetoken, r.subscription) for r in read_received(spark, f"{run}/sink").collect())
    assert got == [("a", 1, "g"), ("b", 4, "g"), ("b", 4, "h")]
