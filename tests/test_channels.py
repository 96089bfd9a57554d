"""Channel lists split like Java's String.split(","), as a set."""

import pytest

from channelstream.functions.channels import EmptyChannelSet, channel_set, parse_channel_list


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a,b,a", ["a", "b"]),
        ("a,b,,", ["a", "b"]),
        ("a, b", ["a", " b"]),
        ("a,,b", ["a", "b"]),
        ("fleet/telemetry,007,fleet/telemetry, chat/lobby,,", ["fleet/telemetry", "007", " chat/lobby"]),
    ],
)
def test_parse(text, expected):
    assert parse_channel_list(text) == expected


@pytest.mark.parametrize("text", ["", ",", ",,,"])
def test_empty_is_an_error(text):
    with pytest.raises(EmptyChannelSet):
        parse_channel_list(text)


def test_list_input_drops_empty_items():
    assert parse_channel_list(["fleet/telemetry", "Chat/Lobby", "chat/lobby ", ""]) == [
        "fleet/telemetry", "Chat/Lobby", "chat/lobby "]


def test_column_form_agrees(spark):
    texts = ["a,b,a", "a,b,,", "a, b", "a,,b", "", ",", None, "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(channel_set("t").alias("s")).collect()]
    for text, items in zip(texts, got):
        if text is None:
            assert items is None
        elif text.replace(",", "") == "":
            assert items == []
        else:
            assert items == parse_channel_list(text)
