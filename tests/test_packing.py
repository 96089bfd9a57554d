"""Packing a landed folder: small inputs, readers that began before, packing that breaks off."""

import pytest

from channelstream.session import work_dir
from channelstream.streaming import packing
from channelstream.streaming.packing import land_part, pack, read_packed, replaced_parts

MESSAGE = "channel string, timetoken bigint, publisher string, payload string, subscription string"


def land(spark, folder, *messages):
    land_part(spark.createDataFrame([(c, t, None, "", None) for c, t in messages], MESSAGE), folder)


def rows(df):
    return sorted(((r.channel, r.timetoken) for r in df.collect()), key=str)


def test_readers_see_every_message_once(spark):
    folder = f"{work_dir(spark, 'test-packing')}/landed"
    assert read_packed(spark, folder).count() == 0 and pack(spark, folder) == 0
    first = [(None, 1), ("", 2), ("007", 3), (" a", 4), ("a", 4), ("a", 4)]
    for message in first:
        land(spark, folder, message)
    began_before = read_packed(spark, folder)
    assert pack(spark, folder) == 6
    assert rows(began_before) == rows(read_packed(spark, folder)) == sorted(first, key=str)
    assert len(read_packed(spark, folder).inputFiles()) < len(began_before.inputFiles())
    assert len(replaced_parts(spark, folder)) == 6 and pack(spark, folder) == 0
    land(spark, folder, ("b", 5))
    land(spark, folder, ("b", 6), ("b", 7))
    assert pack(spark, folder, packed_messages=3) == 2  # the first pack is large enough
    assert rows(read_packed(spark, folder)) == sorted([*first, ("b", 5), ("b", 6), ("b", 7)], key=str)


def test_packing_that_breaks_off_changes_nothing(spark, monkeypatch):
    folder = f"{work_dir(spark, 'test-packing')}/landed"
    for token in (1, 2):
        land(spark, folder, ("a", token))

    def break_off(messages, folder, first, last):
        messages.write.parquet(f"{folder}/rows/unfinished")
        raise RuntimeError("broken off")

    with monkeypatch.context() as m:
        m.setattr(packing, "_store", break_off)
        with pytest.raises(RuntimeError):
            pack(spark, folder)
    assert rows(read_packed(spark, folder)) == [("a", 1), ("a", 2)]
    assert pack(spark, folder) == 2
    assert rows(read_packed(spark, folder)) == [("a", 1), ("a", 2)]
