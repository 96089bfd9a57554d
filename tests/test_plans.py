"""Physical plans: filters reach the scan, small sides broadcast, no Python in JVM-only reports."""

import pytest

from channelstream.plans import batch

from .conftest import data_dir

JVM_ONLY = ["distinct_publishers", "heavy_publishers", "latest_per_channel", "top_channels", "payload_sizes",
            "publisher_channels", "delivery_latency", "latency_percentiles", "hourly_rollup",
            "daily_channel_activity", "dedupe_redeliveries", "source_lineage", "group_lineage",
            "subscription_check", "latest_offsets", "offset_backlog", "quarantine_report"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(batch, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_group_joins_broadcast(spark):
    text = plan_text(batch.subscription_check(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_selection_prunes_columns_and_pushes_filters(spark):
    text = plan_text(batch.select_channels_job(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [In(channel" in scan
    assert "received_at" not in scan.split("ReadSchema")[1]


def test_time_range_uses_timetoken_bounds(spark):
    scan = [line for line in plan_text(batch.time_range_select(spark, data_dir("sf0.001"))).splitlines()
            if "FileScan" in line][0]
    assert "GreaterThanOrEqual(timetoken,17738424000000000)" in scan
    assert "LessThan(timetoken,17738430000000000)" in scan
