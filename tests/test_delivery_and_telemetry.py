"""Ordered delivery, hourly telemetry and occupancy, on small inputs and against a plain reading of the stored log."""

import json
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from channelstream.operators.occupancy import channel_occupancy
from channelstream.plans import batch, streams
from channelstream.schema import LOG
from channelstream.sources.log import read_messages, read_table
from channelstream.streaming.delivery import deliver_in_order, read_delivered, read_late

from .conftest import assert_same, data_dir, duck

MINUTE = 600_000_000
DAY = 1440 * MINUTE


def message(channel, sent, arrived, payload="x", publisher="p"):
    """A made-up message; times in minutes since 1970."""
    return channel, int(sent * MINUTE), publisher, payload, None, datetime.fromtimestamp(arrived * 60, timezone.utc)


def append(spark, rows, folder):
    spark.createDataFrame(rows, LOG).repartition(2).write.mode("append").parquet(folder)


def test_messages_leave_in_order_and_late_ones_are_reported(spark, tmp_path):
    log, out, checkpoint = (str(tmp_path / name) for name in ("log", "out", "checkpoint"))

    def run(rows, ended=False):
        append(spark, rows, log)
        deliver_in_order(read_messages(spark, log, streaming=True, max_files_per_trigger=1), out, checkpoint, ended=ended)
        delivered = sorted(((r.channel or "", r.timetoken / MINUTE, r.position) for r in read_delivered(spark, out).collect()))
        return delivered, sorted(r.timetoken / MINUTE for r in read_late(spark, out).collect())

    # At minute 15, what was sent before minute 5 can have no further company.
    first = [message("a", 4, 5), message("a", 2, 12), message("a", 1, 12), message(None, 3, 4), message("a", 5, 15), message("a", 2, 3)]
    expected = [("", 3, 1), ("a", 2, 1), ("a", 2, 1), ("a", 4, 3)]
    assert run(first) == (expected, [1])
    # A message that arrives just in time joins the one that waited.
    expected += [("a", 5, 4), ("a", 5, 4)]
    assert run([message("a", 5, 15), message("a", 30, 31), message("a", 6, 31)]) == (expected, [1, 6])
    expected += [("a", 30, 6), ("b", 29, 1)]
    assert run([message("b", 29, 31)], ended=True) == (expected, [1, 6])
    # Nothing new: nothing is delivered again.
    deliver_in_order(read_messages(spark, log, streaming=True), out, checkpoint, ended=True)
    assert read_delivered(spark, out).count() == len(expected)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_delivery_of_the_stored_log(spark, tables):
    assert_same(streams.ordered_delivery(spark, data_dir(tables)), duck(data_dir(tables)), streams.ORDERED_DELIVERY_SQL)


def objects(log):
    for row in log:
        try:
            value = json.loads(row.payload or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            yield row, value


def is_number(value):
    return type(value) in (int, float)


def hourly_of(log):
    """Hourly values from a plain pass over the distinct readings."""
    found = {}
    for row, value in objects(log):
        if row.publisher is not None and is_number(value.get("temp")) and is_number(value.get("bat")) and type(value.get("ok")) is bool:
            found[tuple(row)[:5]] = value
    hours = defaultdict(list)
    for (_, timetoken, publisher, _, _), value in found.items():
        hours[publisher, timetoken // (60 * MINUTE)].append((value["temp"], value["bat"]))
    return {
        key: (len(values), min(t for t, _ in values), max(t for t, _ in values), pytest.approx(sum(t for t, _ in values) / len(values)), min(b for _, b in values))
        for key, values in hours.items()
    }


def hourly_rows(df):
    assert df.columns == ["publisher", "hour", "n_readings", "min_temp", "max_temp", "mean_temp", "min_bat"]
    seconds = df.selectExpr("publisher", "unix_seconds(hour) div 3600 AS hour", *df.columns[2:]).collect()
    return {(r.publisher, r.hour): tuple(r)[2:] for r in seconds}


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_hourly_telemetry_of_the_stored_log(spark, tables):
    log = read_table(spark, data_dir(tables), "channel_log").collect()
    assert hourly_rows(streams.telemetry_hourly(spark, data_dir(tables))) == hourly_of(log)


def occupancy_of(log):
    """Occupancy from a plain pass over each channel's moments, minute pieces and all."""
    moments = defaultdict(dict)
    for row, value in objects(log):
        if type(value.get("action")) is str and type(value.get("occupancy")) is int and abs(value["occupancy"]) < 2**63:
            known = moments[row.channel]
            known[row.timetoken] = max(known.get(row.timetoken, value["occupancy"]), value["occupancy"])
    days = {}
    for channel, known in moments.items():
        times = sorted(known)
        end = (times[-1] // DAY + 1) * DAY
        for start, until in zip(times, times[1:] + [end]):
            for day in range(start // DAY, max(start, until - 10) // DAY + 1):
                held = min(until // 10, (day + 1) * DAY // 10) - max(start // 10, day * DAY // 10)
                peak, area, total = days.get((channel, day), (known[start], 0, 0))
                days[channel, day] = max(peak, known[start]), area + known[start] * held, total + held
    return {key: (peak, pytest.approx(area / total)) for key, (peak, area, total) in days.items()}


def occupancy_rows(df):
    assert df.columns == ["channel", "day", "peak", "mean_occupancy"]
    return {(r.channel, r.number): (r.peak, r.mean_occupancy) for r in df.selectExpr("*", "unix_date(day) AS number").collect()}


def test_occupancy_by_day(spark):
    presence = '{"action": "join", "occupancy": %s}'
    rows = [("a", 720, 4), ("a", 1080, 8), ("a", 1080, 2), ("a", 3600, 1), ("a", 3601, "1.0"), (None, 0, 3)]
    log = spark.createDataFrame([message(channel, sent, sent, presence % n) for channel, sent, n in rows] * 2, LOG)
    assert occupancy_rows(channel_occupancy(log)) == {("a", 0): (8, 6), ("a", 1): (8, 8), ("a", 2): (8, 4.5), (None, 0): (3, 3)}
    for tables in ("odd", "sf0.001"):
        log = read_table(spark, data_dir(tables), "channel_log").collect()
        assert occupancy_rows(batch.channel_occupancy(spark, data_dir(tables))) == occupancy_of(log)
