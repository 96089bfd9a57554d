"""Fields, order lines and device readings against results worked out by hand and a plain JSON reading."""

import json
from collections import Counter

from channelstream.operators.archive import update_archive
from channelstream.operators.payloads import order_lines, payload_fields
from channelstream.plans import batch, streams
from channelstream.session import work_dir
from channelstream.sources.log import read_table

from .conftest import data_dir

SCHEMA = "channel string, timetoken bigint, publisher string, payload string, subscription string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def messages(spark, payloads):
    return spark.createDataFrame([("a", i, "p", text, None) for i, text in enumerate(payloads)], SCHEMA)


def test_fields_by_type(spark):
    texts = ['{"a": 1, "a": "x", "a": 2}', ' {"a": 1.5e3, "": null}\n', '{"\\u0061": [], "A": {"b": 1}, "t": true}', "{}",
             "[1]", "{'a': 1}", None, "", '{"\\ud83d": 1}', '{"a": ' + "[" * 50_000 + "]" * 50_000 + "}"]
    assert rows(payload_fields(messages(spark, texts))) == Counter({
        ("a", "a", "number", 2): 1, ("a", "a", "string", 1): 1, ("a", "", "null", 1): 1, ("a", "a", "array", 2): 1,
        ("a", "A", "object", 1): 1, ("a", "t", "boolean", 1): 1, ("a", "�", "number", 1): 1})


def test_order_lines_keep_their_places(spark):
    items = '[{"sku": "s", "qty": 2}, 5, {"sku": "s", "qty": 1.0}, {"sku": "t", "qty": true}, {"qty": -9223372036854775808, "sku": ""},'
    items += ' {"sku": "u", "qty": 9223372036854775808}, {"sku": "v", "qty": 1e2}, {"sku": "v", "qty": "1"}]'
    texts = ['{"order": {"id": "o", "items": %s}}' % items, '{"\\u006frder": {"items": [{"sku": "é", "qty": -0}], "id": "o"}}',
             '{"order": {"id": 1, "items": []}}', '{"order": []}', '{"order": {"id": "o", "items": {}}}', "order items", None]
    df = messages(spark, texts)
    assert rows(order_lines(df.unionAll(df))) == Counter(
        [("o", 0, "s", 2, "a", 0), ("o", 4, "", -(2**63), "a", 0), ("o", 0, "é", 0, "a", 1)])


def test_stored_orders_and_readings_match_a_plain_reading(spark):
    for tables in ("sf0.001", "odd"):
        log = {tuple(r)[:5] for r in read_table(spark, data_dir(tables), "channel_log").collect()}
        lines, devices = Counter(), {}
        for channel, timetoken, publisher, payload, _ in log:
            try:
                value = json.loads(payload or "")
            except ValueError:
                continue
            if not isinstance(value, dict):
                continue
            if isinstance(value.get("order"), dict):
                for i, item in enumerate(value["order"]["items"]):
                    lines[value["order"]["id"], i, item["sku"], item["qty"], channel, timetoken] += 1
            if publisher is not None and {"temp", "bat", "ok"} <= set(value):
                reading = (timetoken, payload.encode(), float(value["temp"]), float(value["bat"]), value["ok"])
                devices[publisher] = max(devices.get(publisher, reading), reading)
        assert lines and rows(batch.order_lines(spark, data_dir(tables))) == lines
        assert devices and rows(streams.device_status(spark, data_dir(tables))) == Counter(
            (p, t, *reading) for p, (t, _, *reading) in devices.items())


def test_archive_adds_only_to_days_that_gain_messages(spark):
    day = 864_000_000_000
    path = f"{work_dir(spark, 'test-archive')}/days"
    first = [("a", 5, None, "x", None), ("a", 5, None, "x", None), (None, day, "p", None, None)]
    late = [("a", 5, None, "x", None), (None, day, "p", "", None), ("a", 2 * day - 1, "p", "x", None), ("a", 2 * day, "p", "x", "g")]
    report = lambda added: sorted((r.day.day, r.n_messages, r.change) for r in update_archive(spark.createDataFrame(added, SCHEMA), path).collect())
    assert report(first) == [(1, 1, "new"), (2, 1, "new")]
    files = set(spark.read.parquet(path).inputFiles())
    assert report(late) == [(1, 1, "kept"), (2, 3, "changed"), (3, 1, "new")]
    grown = set(spark.read.parquet(path).inputFiles())
    assert files < grown and not [f for f in grown - files if "day=1970-01-01" in f]
    assert {change for _, _, change in report(late)} == {"kept"}
    assert set(spark.read.parquet(path).inputFiles()) == grown
