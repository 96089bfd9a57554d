"""JSON-object classification follows RFC 8259 strictly."""

import pytest

from channelstream.functions.payload import Members, _load_deep, is_json_object, json_object, payload_kind

CASES = [
    ('{"k": 1}', True),
    (' \n{"a": [1, 2, {"b": null}]}\t', True),
    ('{"a": 1, "a": 2}', True),
    ("{}", True),
    ("[1, 2]", False),
    ("42", False),
    ('"text"', False),
    ("{'a': 1}", False),
    ('{"a": 1} x', False),
    ('{"a": NaN}', False),
    ('{"a": 01}', False),
    ('{"a": "tab\there"}', False),
    ("not json", False),
    ("{", False),
    (' {"a": 1}', False),
]


def test_is_json_object(spark):
    df = spark.createDataFrame(CASES, "payload string, expected boolean")
    for r in df.select("expected", is_json_object("payload").alias("got")).collect():
        assert r.got == r.expected


def test_kinds(spark):
    df = spark.createDataFrame([(None,), ("",), ('{"a":1}',), ("[1]",)], "payload string")
    assert [r.k for r in df.select(payload_kind("payload").alias("k")).collect()] == ["null", "empty", "json_object", "other"]


@pytest.mark.parametrize("text, expected", [c for c in CASES if len(c[0]) < 100] + [
    ('{"a": [1, {"b": []}], "c": "\\u00e9"}', True), ('{"a": [1,]}', False), ('{"a" 1}', False), ('{"a": 1,}', False),
    ("{1: 2}", False), ('{"a": [}', False), ("{}{}", False), ("", False), ("}", False), ('{"a": [1 2]}', False),
])
def test_check_without_recursion_agrees(text, expected):
    try:
        value = _load_deep(text)
    except ValueError:
        value = None
    assert isinstance(value, Members) == expected
    assert not expected or value == json_object(text)


def test_length_and_depth_have_no_limit():
    deep = '{"a": ' + "[" * 200_000 + "]" * 200_000 + ', "n": 1}'
    assert [name for name, _ in json_object(deep)] == ["a", "n"]
    assert json_object('{"n": ' + "7" * 5000 + "}") == [("n", "7" * 5000)]
