"""Audits of copies and device faults, on small inputs and against a plain reading of the stored log."""

import json
from collections import defaultdict

from channelstream.operators.audit import audit_copy
from channelstream.operators.faults import device_faults
from channelstream.plans import batch
from channelstream.sources.log import read_table

from .conftest import data_dir

SCHEMA = "channel string, timetoken bigint, publisher string, payload string, subscription string"
DAY = 864_000_000_000


def test_differences_by_channel_and_day(spark):
    log = [("a", 1, "p", "x", None)] * 3 + [("a", DAY, None, None, None), (None, 5, "p", "", "g"), ("same", 1, None, None, None)]
    copy = [("a", 1, "p", "x", None), ("a", DAY, None, "", None), (None, 5, "p", "", "g"), (None, 5, "p", "", "g"), ("same", 1, None, None, None)]
    log, copy = spark.createDataFrame(log, SCHEMA), spark.createDataFrame(copy, SCHEMA)
    report = lambda a, b: sorted(((r.channel, r.day.day, r.n_missing, r.n_surplus) for r in audit_copy(a, b).collect()), key=str)
    assert report(log, copy) == [("a", 1, 2, 0), ("a", 2, 1, 1), (None, 1, 0, 1)]
    assert report(copy, log) == [("a", 1, 0, 2), ("a", 2, 1, 1), (None, 1, 1, 0)]


def faults_of(log):
    """Episodes from a plain pass over each device's readings."""
    moments = defaultdict(dict)
    for _, timetoken, publisher, payload, _ in log:
        try:
            value = json.loads(payload or "")
        except ValueError:
            continue
        if publisher is not None and isinstance(value, dict) and {"temp", "bat", "ok"} <= set(value):
            moments[publisher][timetoken] = moments[publisher].get(timetoken, False) or not value["ok"]
    faults = []
    for publisher, found in moments.items():
        fault = None
        for timetoken, faulty in sorted(found.items()):
            if faulty:
                fault = fault or [publisher, timetoken, None, 0]
                fault[3] += 1
            elif fault:
                faults.append((publisher, fault[1], timetoken, fault[3]))
                fault = None
        if fault:
            faults.append(tuple(fault))
    return sorted(faults, key=str)


def test_faults_match_a_plain_pass(spark):
    reading = '{"temp": 1, "bat": 2, "ok": %s}'
    made_up = [("a", t, "p", reading % ok, None) for t, ok in enumerate(["false", "true", "false", "false", "true", "true", "false"])]
    made_up += [("b", 4, "p", reading % "false", None), ("b", 2, "q", reading % "true", None), (None, 9, None, reading % "false", None)]
    found = device_faults(spark.createDataFrame(made_up * 2, SCHEMA).repartition(3))
    assert found.columns == ["publisher", "start_timetoken", "recovered_timetoken", "n_faulty"]
    assert sorted(map(tuple, found.collect())) == [("p", 0, 1, 1), ("p", 2, 5, 3), ("p", 6, None, 1)]
    for tables in ("odd", "sf0.001"):
        log = [tuple(r)[:5] for r in read_table(spark, data_dir(tables), "channel_log").collect()]
        assert sorted(map(tuple, batch.device_faults(spark, data_dir(tables)).collect()), key=str) == faults_of(log)
