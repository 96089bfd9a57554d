"""Payload inspection.

Payloads are opaque text; these helpers classify and measure them. Sizes are
built-in expressions (``octet_length`` counts UTF-8 bytes, ``char_length``
counts code points). Deciding whether a text is exactly one JSON object needs a
strict RFC 8259 parser, which Spark's lenient JSON readers are not (they accept
single quotes, control characters and trailing text), so that single test runs
in a vectorized pandas UDF, fed only the texts that could be an object at all.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# One JSON token: a string, another plain value, or a structural character.
_TOKEN = re.compile(
    r'''[ \t\n\r]*(?:(?P<string>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'''
    r'''|(?P<plain>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|(?P<mark>[][{},:]))'''
)


class Number(str):
    """A JSON number as written, so that it may have any length."""


class Members(list):
    """The (name, value) pairs of a JSON object in order, repeated names included."""


def _load(text: str):
    return json.loads(
        text, parse_constant=_reject_constant, parse_int=Number, parse_float=Number, object_pairs_hook=Members
    )


def _load_deep(text: str):
    """The same value without recursion, for texts nested too deeply for the parser."""
    whole, text = [], text.rstrip(JSON_WHITESPACE)
    open_values, names, wanted, at = [whole], [], "value", 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None or wanted == "end":
            raise ValueError("not JSON")
        at, mark = token.end(), token["mark"]
        if wanted in ("value", "value or ]") and mark in ("{", "[", None):
            value = Members() if mark == "{" else [] if mark == "[" else _load(token["string"] or token["plain"])
            parent = open_values[-1]
            parent.append((names.pop(), value) if isinstance(parent, Members) else value)
            if mark:
                open_values.append(value)
                wanted = "key or }" if mark == "{" else "value or ]"
            else:
                wanted = "more"
        elif wanted in ("key", "key or }") and token["string"]:
            names.append(_load(token["string"]))
            wanted = ":"
        elif wanted == ":" and mark == ":":
            wanted = "value"
        elif wanted == "more" and mark == ",":
            wanted = "key" if isinstance(open_values[-1], Members) else "value"
        elif mark == ("}" if isinstance(open_values[-1], Members) else "]") and wanted in ("more", f"key or {mark}", f"value or {mark}"):
            open_values.pop()
            wanted = "more"
        else:
            raise ValueError("not JSON")
        if wanted == "more" and len(open_values) == 1:
            wanted = "end"
    if wanted != "end":
        raise ValueError("not JSON")
    return whole[0]


def json_object(text: str | None) -> Members | None:
    """The members of a text that is exactly one JSON object, else ``None``."""
    if text is None:
        return None
    try:
        value = _load(text)
    except ValueError:
        return None
    except RecursionError:
        try:
            value = _load_deep(text)
        except ValueError:
            return None
    return value if isinstance(value, Members) else None


def plain_text(text: str) -> str:
    """A JSON string's value as storable text: half a surrogate pair becomes U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


@F.pandas_udf(BooleanType())
def _json_object_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else json_object(t) is not None).astype("boolean")


def looks_like_object(payload: str | Column) -> Column:
    """Cheap JVM-side prefilter: after JSON white space, the text starts with ``{`` and ends with ``}``."""
    col = F.col(payload) if isinstance(payload, str) else payload
    trimmed = F.btrim(col, F.lit(JSON_WHITESPACE))
    return trimmed.startswith("{") & trimmed.endswith("}")


def strict_json_object(payload: str | Column) -> Column:
    """The strict parser alone (a pandas UDF). Spark runs it on every row of its
    input, so apply it to rows already filtered with ``looks_like_object``."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return _json_object_udf(col)


def is_json_object(payload: str | Column) -> Column:
    """True when the whole text is one valid JSON value and that value is an object.

    Null for a null payload. For large inputs prefer filtering with
    ``looks_like_object`` first and applying ``strict_json_object`` to the rest,
    as ``operators.activity.payload_kinds`` does.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.when(col.isNull(), F.lit(None).cast("boolean")).when(
        looks_like_object(col), _json_object_udf(col)
    ).otherwise(F.lit(False))


def payload_kind(payload: str | Column) -> Column:
    """One of ``null``, ``empty``, ``json_object`` or ``other``."""
    col = F.col(payload) if isinstance(payload, str) else payload
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col == F.lit(""), F.lit("empty"))
        .when(is_json_object(col), F.lit("json_object"))
        .otherwise(F.lit("other"))
    )
