"""Envelope projection, selection and time conversion on hand-written edge messages."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelstream.functions.timetoken import event_time, timetoken_of, to_timetoken
from channelstream.operators.envelope import select_channels, start_after, time_range, to_envelope
from channelstream.schema import ENVELOPE_COLUMNS

EDGE = [
    ("a", 15580000001234567, "p1", '{"k": 1}', None),
    ("a", 15580000001234567, "p2", "not json", "g"),
    (None, 15580000001234568, None, None, None),
    ("007", 15580000001234569, "p1", "", None),
    ("a/b", 15580000001234570, "p1", "héllo 世界", None),
]
SCHEMA = "channel string, timetoken bigint, publisher string, payload string, subscription string"


@pytest.fixture
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def test_projection_keeps_rows_and_drops_extras(spark, edge):
    df = to_envelope(edge.withColumn("received_at", F.current_timestamp()))
    assert df.columns == list(ENVELOPE_COLUMNS)
    assert sorted(df.collect(), key=str) == sorted(edge.collect(), key=str)


def test_missing_nullable_column_becomes_null(spark):
    df = to_envelope(spark.createDataFrame([("a", 1)], "topic string, timetoken bigint"), channel="topic")
    assert df.collect()[0].asDict() == {"channel": "a", "timetoken": 1, "publisher": None, "payload": None,
                                        "subscription": None}


def test_null_timetoken_fails(spark):
    df = spark.createDataFrame([("a", None, "p1", "x", None)], SCHEMA)
    with pytest.raises(PySparkException):
        to_envelope(df).collect()


def test_selection(edge):
    assert {r.channel for r in select_channels(edge, "a,007,").collect()} == {"a", "007"}
    assert select_channels(edge, ["A"]).count() == 0
    assert start_after(edge, 15580000001234568).count() == 2


def test_event_time_and_back(spark, edge):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = edge.select(event_time("timetoken").alias("t"), F.unix_micros(event_time("timetoken")).alias("us")).first()
        assert row.us == 1558000000123456
        back = edge.select(to_timetoken(event_time("timetoken")).alias("tt")).first().tt
        assert back == 15580000001234560
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_bounds_are_exact():
    assert timetoken_of(datetime(2026, 3, 18, 14, tzinfo=timezone.utc)) == 17738424000000000
    assert timetoken_of("2026-03-18 14:10:00") == 17738430000000000


def test_time_range_pushes_to_scan(spark, tmp_path):
    spark.createDataFrame(EDGE, SCHEMA).write.parquet(str(tmp_path / "log"))
    df = time_range(spark.read.parquet(str(tmp_path / "log")), "2019-05-16 09:46:40", "2019-05-16 09:46:41")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "timetoken" in plan.split("PushedFilters")[1]
    assert df.count() == 5
