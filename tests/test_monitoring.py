"""Channel monitoring and position commits against results worked out by hand."""

from channelstream.operators.monitoring import HOUR, MINUTE, channel_throughput, offset_lag_time, traffic_spikes
from channelstream.plans.batch import commit_offsets
from channelstream.session import work_dir

from .conftest import data_dir


def log(spark, rows):
    return spark.createDataFrame(rows, "channel string, timetoken bigint, payload string")


def test_burst_after_a_quiet_day(spark):
    steady = [("a", h * HOUR, "x") for h in range(48)]
    bursts = [(c, 30 * HOUR + i, "x") for c in ("a", None) for i in range(12)]
    too_early = [("b", 5 * HOUR + i, "x") for i in range(50)]
    found = traffic_spikes(log(spark, steady + bursts + too_early)).collect()
    assert sorted((str(r.channel), r.hour.day, r.n_messages, r.n_before) for r in found) == [("None", 2, 12, 0), ("a", 2, 13, 24)]


def test_percentile_is_a_minute_that_occurred(spark):
    rows = [("a", m * MINUTE + i, "é" if m else None) for m in range(101) for i in range(m + 1)]
    day = channel_throughput(log(spark, rows)).collect()
    assert [(r.n_minutes, r.messages_p99, r.bytes_p99) for r in day] == [(101, 100, 200)]


def test_lag_is_never_negative(spark):
    commits = [(i, "s", c, t, None) for i, (c, t) in enumerate([("a", 5), ("a2", 900), ("b", None), ("none", 5)])]
    offsets = spark.createDataFrame(commits, "commit_id bigint, reference_name string, channel string, last_timetoken bigint, committed_at timestamp")
    lags = offset_lag_time(log(spark, [("a", 105, ""), ("a2", 105, ""), ("b", 7, "")]), offsets).collect()
    assert {r.channel: r.lag_micros for r in lags} == {"a": 10, "a2": 0, "b": None, "none": None}


def test_second_commit_changes_nothing(spark):
    commits = f"{work_dir(spark, 'test-commits')}/commits"
    first = commit_offsets(spark, data_dir("odd"), commits)
    written = spark.read.parquet(commits).count()
    assert written == first.where("updated").count() > 0
    second = commit_offsets(spark, data_dir("odd"), commits)
    assert second.where("updated").count() == 0
    assert spark.read.parquet(commits).count() == written
