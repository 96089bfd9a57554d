"""Channel connector: retries, quarantine, restarts and start positions over small fetch logs."""

import json

import pytest
from pyspark.sql.utils import StreamingQueryException
from channelstream.session import work_dir
from channelstream.sources.connector import open_connector
from channelstream.sources.journal import FileJournal
from channelstream.sources.transport import MessageLogTransport
from channelstream.streaming.backfill import arrange_log, backfill, channel_ranges, channel_sizes
from channelstream.streaming.connector import read_quarantine, read_sink, run_connector

FETCH_SCHEMA = (
    "fetch_id bigint, reference_name string, attempt int, seq int, channel string, timetoken bigint, "
    "publisher string, payload string, subscription string, fetched_at timestamp"
)

# Made-up fetch records: fetch 1 fails once after two records, fetch 2 has a
# record without a timetoken and a channel with a leading space.
FIRST = [
    (1, "Source1", 1, 0, "a", 100, "p", "x", None),
    (1, "Source1", 1, 1, "a", 110, "p", "y", None),
    (1, "Source1", 2, 0, "a", 100, "p", "x", None),
    (1, "Source1", 2, 1, "a", 110, "p", "y", None),
    (1, "Source1", 2, 2, "a", 120, "p", "z", "g"),
    (2, "Source1", 1, 0, " b", 105, "q", "", None),
    (2, "Source1", 1, 1, " b", None, "q", "broken", None),
    (2, "Source1", 1, 2, " b", 106, None, None, None),
]
SECOND = [
    (3, "Source1", 1, 0, "a", 130, "p", "w", None),
    (4, "Source1", 1, 0, "c", 50, "r", "new channel", None),
]
NEEDS_THREE = [
    (5, "Source1", 1, 0, "a", 200, "p", "x", None),
    (5, "Source1", 2, 0, "a", 200, "p", "x", None),
    (5, "Source1", 3, 0, "a", 200, "p", "x", None),
    (5, "Source1", 3, 1, "a", 210, "p", "y", None),
]

OPTIONS = {
    "referenceName": "Source1",
    "subscriber-key": "subscriber_key",
    "channels": "a, b,c",
    "reconnection-policy": "linear",
    "max-reconnect-attempts": "5",
    "use-proxy": "false",
    "start": "earliest",
}


def write_fetches(spark, path, rows, mode="append"):
    stamped = [r + (None,) for r in rows]
    spark.createDataFrame(stamped, FETCH_SCHEMA).coalesce(1).write.mode(mode).parquet(path)


def envelopes(df):
    return sorted(tuple(r) for r in df.collect())


def delivered(rows):
    top = {}
    for r in rows:
        top[r[0]] = max(top.get(r[0], 0), r[2])
    return sorted((r[4], r[5], r[6], r[7], r[8]) for r in rows if r[2] == top[r[0]] and r[5] is not None)


def test_retry_keeps_delivered_attempt_and_quarantines(spark):
    run = work_dir(spark, "test-connector")
    write_fetches(spark, f"{run}/log", FIRST)
    run_connector(spark, {**OPTIONS, "path": f"{run}/log"}, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert envelopes(read_sink(spark, f"{run}/sink")) == delivered(FIRST)
    q = read_quarantine(spark, f"{run}/q").collect()
    assert [(r.fetch_id, r.seq, r.channel) for r in q] == [(2, 1, " b")]


def test_restart_emits_each_message_once(spark):
    run = work_dir(spark, "test-connector")
    opts = {**OPTIONS, "path": f"{run}/log"}
    write_fetches(spark, f"{run}/log", FIRST)
    run_connector(spark, opts, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    write_fetches(spark, f"{run}/log", SECOND)
    run_connector(spark, opts, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    run_connector(spark, opts, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert envelopes(read_sink(spark, f"{run}/sink")) == delivered(FIRST + SECOND)


def test_latest_start_skips_stored_and_never_moves(spark):
    run = work_dir(spark, "test-connector")
    opts = {**OPTIONS, "path": f"{run}/log", "start": "latest"}
    write_fetches(spark, f"{run}/log", FIRST)
    run_connector(spark, opts, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert read_sink(spark, f"{run}/sink").count() == 0
    write_fetches(spark, f"{run}/log", SECOND)
    run_connector(spark, opts, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert envelopes(read_sink(spark, f"{run}/sink")) == delivered(SECOND)


def test_policy_none_gives_up_on_a_failed_fetch(spark):
    run = work_dir(spark, "test-connector")
    write_fetches(spark, f"{run}/log", FIRST)
    opts = {**OPTIONS, "path": f"{run}/log", "reconnection-policy": "none"}
    with pytest.raises(StreamingQueryException):
        run_connector(spark, opts, f"{run}/sink", f"{run}/q", f"{run}/ckpt")


def test_attempt_limit(spark):
    run = work_dir(spark, "test-connector")
    write_fetches(spark, f"{run}/log", NEEDS_THREE)
    with pytest.raises(StreamingQueryException):
        run_connector(spark, {**OPTIONS, "path": f"{run}/log", "max-reconnect-attempts": "1"},
                      f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    run_connector(spark, {**OPTIONS, "path": f"{run}/log", "reconnection-policy": "exponential",
                          "max-reconnect-attempts": "2"}, f"{run}/sink2", f"{run}/q2", f"{run}/ckpt2")
    assert read_sink(spark, f"{run}/sink2").count() == 2


def test_batch_read_matches_stream(spark):
    run = work_dir(spark, "test-connector")
    write_fetches(spark, f"{run}/log", FIRST + SECOND)
    batch = open_connector(spark, {**OPTIONS, "path": f"{run}/log"}, streaming=False)
    got = sorted(tuple(r)[:5] for r in batch.where("timetoken IS NOT NULL").collect())
    assert got == delivered(FIRST + SECOND)


def test_new_checkpoint_keeps_what_another_landed(spark):
    run = work_dir(spark, "test-two-checkpoints")
    for part, rows in (("one", FIRST), ("two", SECOND)):
        write_fetches(spark, f"{run}/{part}", rows)
        run_connector(spark, {**OPTIONS, "path": f"{run}/{part}"}, f"{run}/sink", f"{run}/q", f"{run}/ckpt-{part}")
    landed = [tuple(r) for r in read_sink(spark, f"{run}/sink").collect()]
    assert sorted(landed, key=str) == sorted(delivered(FIRST) + delivered(SECOND), key=str)


def test_start_applies_to_records_and_to_channels_that_were_empty(spark):
    run = work_dir(spark, "test-start")
    options = {**OPTIONS, "path": f"{run}/log", "start": "105"}
    write_fetches(spark, f"{run}/log", FIRST)
    run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    write_fetches(spark, f"{run}/log", SECOND)  # channel c was empty and gets a message from before the start
    run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert sorted(r.timetoken for r in read_sink(spark, f"{run}/sink").collect()) == [106, 110, 120, 130]


def test_late_and_tokenless_fetches_arrive(spark):
    run = work_dir(spark, "test-late")
    options = {**OPTIONS, "path": f"{run}/log"}
    write_fetches(spark, f"{run}/log", FIRST)
    run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    late = [(8, "Source1", 1, 0, "a", 90, "p", "late", None), (9, "Source1", 1, 0, "a", None, "p", "no token", None)]
    write_fetches(spark, f"{run}/log", late)
    run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert envelopes(read_sink(spark, f"{run}/sink")) == delivered(FIRST + late)
    assert sorted(r.fetch_id for r in read_quarantine(spark, f"{run}/q").collect()) == [2, 9]


def test_latest_start_applies_to_records_after_restarts(spark):
    run = work_dir(spark, "test-latest")
    options = {**OPTIONS, "path": f"{run}/log", "start": "latest"}
    write_fetches(spark, f"{run}/log", FIRST)
    run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    for fetch, tokens in ((6, (115, 125)), (7, (119, 135))):  # both begin before the head of channel a, 120
        rows = [(fetch, "Source1", 1, seq, "a", token, "p", "x", None) for seq, token in enumerate(tokens)]
        write_fetches(spark, f"{run}/log", rows)
        run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert sorted(r.timetoken for r in read_sink(spark, f"{run}/sink").collect()) == [125, 135]


def test_attempts_of_a_fetch_may_lie_in_several_files(spark):
    run = work_dir(spark, "test-files")
    for row in FIRST:
        write_fetches(spark, f"{run}/log", [row])
    run_connector(spark, {**OPTIONS, "path": f"{run}/log"}, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert envelopes(read_sink(spark, f"{run}/sink")) == delivered(FIRST)


def test_late_retry_adds_only_new_records(spark):
    run = work_dir(spark, "test-late-retry")
    options = {**OPTIONS, "path": f"{run}/log"}
    # Made up: fetch 1 breaks off and its retry is logged later; record 2 has its timetoken in the retry only.
    token = 17727229144610041  # no float holds it exactly
    first = [(1, "Source1", 1, 0, "a", token, "p", "x", None), (1, "Source1", 1, 1, "a", None, "p", "y", None)]
    retry = [(1, "Source1", 2, seq, "a", token + seq, "p", "xyz"[seq], None) for seq in range(3)]
    for rows, landed in ((first, 1), (retry, 3), ([(1, "Source1", 3, 0, "a", token, "p", "x", None)], 3)):
        write_fetches(spark, f"{run}/log", rows)
        run_connector(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
        assert sorted(r.timetoken for r in read_sink(spark, f"{run}/sink").collect()) == [token + i for i in range(landed)]
    assert [r.seq for r in read_quarantine(spark, f"{run}/q").collect()] == [1]


def test_latest_start_of_a_plain_read_leaves_out_old_messages(spark):
    run = work_dir(spark, "test-plain-latest")
    stream = open_connector(spark, {**OPTIONS, "path": f"{run}/log", "start": "latest"})
    for fetch, token in ((1, 100), (2, 50), (3, 150)):
        write_fetches(spark, f"{run}/log", [(fetch, "Source1", 1, 0, "a", token, "p", "x", None)])
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True)
        query.start(f"{run}/sink").awaitTermination()
    assert [r.timetoken for r in spark.read.parquet(f"{run}/sink").collect()] == [150]


def test_position_does_not_grow_with_the_files(tmp_path):
    journal, sizes = FileJournal(str(tmp_path / "journal")), set()
    for n in range(1000):
        journal.append([f"/log/part-{n}"], {"a": 10_000 + n})
        sizes.add(len(json.dumps({**journal.position(), "entry": 0})))
    assert len(sizes) == 1
    again = FileJournal(str(tmp_path / "journal"))
    assert again.unseen(["/log/part-7", "/log/part-x"]) == ["/log/part-x"]
    assert again.between(997, 999) == ["/log/part-997", "/log/part-998"]


def test_busy_channel_is_read_in_ranges(spark):
    run = work_dir(spark, "test-backfill")
    log = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'busy', concat('quiet ', id % 50)) AS channel", "id div 9 AS timetoken",
        "'p' AS publisher", "string(id) AS payload", "string(null) AS subscription")
    arrange_log(log, f"{run}/log")
    ranges = channel_ranges(log, ["busy", "quiet 1"])
    assert len(ranges["busy"]) > 8 and ranges["busy"] == sorted(set(ranges["busy"]))
    transport = MessageLogTransport(f"{run}/log", {"ranges": json.dumps(ranges)})
    assert len([g for g in transport.plan({}, None) if g[0][0] == "busy"]) == len(ranges["busy"])
    channels = ",".join(["busy", *(f"quiet {i}" for i in range(50))])
    options = {**OPTIONS, "channels": channels, "path": f"{run}/log"}
    for _ in range(2):
        backfill(spark, options, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
        assert envelopes(read_sink(spark, f"{run}/sink").select("payload")) == envelopes(log.select("payload"))


def test_many_quiet_channels_are_read_by_few_requests(spark):
    run = work_dir(spark, "test-quiet")
    log = spark.range(8000).selectExpr(
        "if(id % 4 = 0, 'busy', concat('quiet ', id % 1999)) AS channel", "id div 9 AS timetoken",
        "'p' AS publisher", "string(id) AS payload", "string(null) AS subscription")
    arrange_log(log, f"{run}/log")
    channels = ["busy", *(f"quiet {i}" for i in range(1999))]
    sizes = channel_sizes(log, channels)
    assert sizes["busy"] == (2000, 888) and len(sizes) == 2000
    shares = json.dumps([n * 32 / 8000 for n, _ in sizes.values()])
    transport = MessageLogTransport(f"{run}/log", {"ranges": json.dumps(channel_ranges(log, channels, sizes)), "shares": shares})
    quiet = [request for group in transport.plan({}, None) for request in group if request[0] != "busy"]
    assert len(quiet) < 50 and sum(len(transport.fetch(r, 1)) for r in quiet) == 6000
    start = {"positions": {**transport.progress(channels)["positions"], "quiet 1": 1110 // 9, "quiet 2": None}}
    again = [transport.fetch(request, 1) for group in transport.plan(start, None) for request in group]
    rest = log.where("channel = 'quiet 1' AND timetoken > 123 OR channel = 'quiet 2'")
    assert sorted(p for t in again for p in t["payload"].to_pylist()) == sorted(r.payload for r in rest.collect())


def test_attempts_that_arrive_together_give_the_last_one(spark):
    run = work_dir(spark, "test-together")
    # Made up: the failed attempt of the fetch has lost a payload.
    rows = [(1, "Source1", attempt, 0, "a", 100, "p", payload, None) for attempt, payload in ((1, None), (2, "x"))]
    write_fetches(spark, f"{run}/log", rows)
    run_connector(spark, {**OPTIONS, "path": f"{run}/log"}, f"{run}/sink", f"{run}/q", f"{run}/ckpt")
    assert envelopes(read_sink(spark, f"{run}/sink")) == [("a", 100, "p", "x", None)]
