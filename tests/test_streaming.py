"""Landing, subscribing and checkpointed ingest: batch equals stream, restarts land once."""

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from channelstream.operators.activity import dedupe_redeliveries
from channelstream.plans import streams
from channelstream.schema import ENVELOPE_COLUMNS, LOG
from channelstream.session import work_dir
from channelstream.sources.log import CHANNEL_KEY, DIRECTORIES, own_directory, read_table, subscribe
from channelstream.streaming.ingest import ingest, ingest_lineage, land, read_landed

from .conftest import data_dir

SCHEMA = "channel string, timetoken bigint, publisher string, payload string, subscription string"
ODD_CHANNELS = [("", 1, "p", "x", None), ("007", 2, "p", "", None), (None, 3, None, None, None),
                (" Pad ", 4, "p", "🙂", "g"), ("a/b", 5, "p", "héllo", None), ("a/b", 5, "p", "héllo", None)]


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_land_round_trip_keeps_channel_values(spark):
    run = work_dir(spark, "test-land")
    df = spark.createDataFrame(ODD_CHANNELS, SCHEMA)
    land(df, f"{run}/landed")
    assert multiset(read_landed(spark, f"{run}/landed")) == multiset(df)
    land(df, f"{run}/landed")
    assert read_landed(spark, f"{run}/landed").count() == 2 * len(ODD_CHANNELS)
    assert read_landed(spark, f"{run}/landed").columns == list(ENVELOPE_COLUMNS)


def test_landed_folder_serves_subscription_with_pruning(spark):
    run = work_dir(spark, "test-land")
    land(spark.createDataFrame(ODD_CHANNELS, SCHEMA), f"{run}/landed")
    sub = subscribe(spark, f"{run}/landed", "007,a/b", streaming=False)
    assert sorted(r.channel for r in sub.collect()) == ["007", "a/b", "a/b"]
    plan = sub._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "channel_key" in plan


@pytest.mark.parametrize("parts", [1, 3])
def test_log_is_streamed_from_a_file_and_from_a_folder_of_parts(spark, parts):
    run = work_dir(spark, "test-parts")
    log = spark.createDataFrame([(c, 600_000_000 * t, "p", "x", None, None) for c, t in (("a", 1), ("a", 1), (None, 2))], LOG)
    log.repartition(parts).write.parquet(f"{run}/tables/channel_log.parquet")
    log.write.parquet(f"{run}/tables/other.parquet")
    tables = f"{run}/tables"
    if parts == 1:
        (file,) = spark.read.parquet(f"{tables}/channel_log.parquet").inputFiles()
        tables = f"{run}/single"
        os.makedirs(tables.removeprefix("file:"))
        shutil.copy(file.removeprefix("file://"), f"{tables.removeprefix('file:')}/channel_log.parquet")
    counts = streams.channel_minute_counts(spark, tables)
    assert multiset(counts.select("channel", "n_messages")) == Counter([("a", 2), (None, 1)])
    assert streams.subscribe_stream(spark, tables, "a").count() == 2


def test_pushdown_reaches_scan(spark):
    sub = subscribe(spark, f"{data_dir('sf0.001')}/channel_log.parquet", "fleet/telemetry", 17730000000000000,
                    streaming=False)
    scan = [line for line in sub._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "In(channel" in scan or "EqualTo(channel" in scan
    assert "timetoken" in scan.split("PushedFilters")[1]
    assert "received_at" not in scan


def test_ingest_restart_lands_each_row_once(spark):
    run = work_dir(spark, "test-ingest")
    log = read_table(spark, data_dir("odd"), "channel_log")
    cut = F.lit("2026-03-16 00:00:00").cast("timestamp")
    log.where(F.col("received_at") < cut).write.parquet(f"{run}/src")
    first = ingest(spark, f"{run}/src", f"{run}/sink", f"{run}/ckpt", "Source1")
    assert read_landed(spark, f"{run}/sink").count() == log.where(F.col("received_at") < cut).count()
    log.where(F.col("received_at") >= cut).write.mode("append").parquet(f"{run}/src")
    ingest(spark, f"{run}/src", f"{run}/sink", f"{run}/ckpt", "Source1")
    third = ingest(spark, f"{run}/src", f"{run}/sink", f"{run}/ckpt", "Source1")
    assert third.rows_landed == 0
    assert first.query_id == third.query_id
    assert multiset(read_landed(spark, f"{run}/sink")) == multiset(log.select(*ENVELOPE_COLUMNS))
    lineage = ingest_lineage(spark, f"{run}/sink", "Source1")
    assert lineage.agg(F.sum("n_messages")).first()[0] == log.count()


def test_each_channel_has_its_directory(spark):
    run = work_dir(spark, "test-channels")
    names = ["é" * 300, "a=b%/c", "", None, "007", "A", "a", "hot"]
    rows = spark.createDataFrame([(n, 1) for n in names], "channel string, timetoken bigint")
    rows = rows.selectExpr("channel", "timetoken", "'p' AS publisher", "'x' AS payload", "'' AS subscription")
    land(rows.repartition(4), f"{run}/landed")
    landed = spark.read.parquet(f"{run}/landed")
    assert landed.select(CHANNEL_KEY).distinct().count() == len(names) == len(landed.inputFiles())
    assert {r.channel for r in read_landed(spark, f"{run}/landed").collect()} == set(names)
    for name in names[:2]:
        assert [r.channel for r in subscribe(spark, f"{run}/landed", [name], streaming=False).collect()] == [name]


def test_many_channels_share_directories(spark):
    run = work_dir(spark, "test-many-channels")
    messages = spark.range(3000).selectExpr(
        "concat('quiet ', id) AS channel", "id AS timetoken", "'p' AS publisher", "'x' AS payload", "'' AS subscription")
    land(messages, f"{run}/landed")
    assert len(read_landed(spark, f"{run}/landed").inputFiles()) <= DIRECTORIES
    assert multiset(read_landed(spark, f"{run}/landed")) == multiset(messages)
    chosen = subscribe(spark, f"{run}/landed", ["quiet 7"], streaming=False)
    assert [r.timetoken for r in chosen.collect()] == [7]


def test_folder_with_a_directory_for_each_channel_is_still_read(spark):
    run = work_dir(spark, "test-own-directories")
    df = spark.createDataFrame(ODD_CHANNELS, SCHEMA)
    df.where("channel IS NOT NULL").withColumn(CHANNEL_KEY, own_directory(F.col("channel"))).write.partitionBy(CHANNEL_KEY).parquet(f"{run}/landed")
    sub = subscribe(spark, f"{run}/landed", "007,a/b", streaming=False)
    assert sorted(r.channel for r in sub.collect()) == ["007", "a/b", "a/b"]
