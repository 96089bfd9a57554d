"""Tables made from what JSON payloads hold.

Payloads stay opaque on ingest; these operators look inside afterwards. Only a
strict parser decides what is a JSON object, so each operator first drops, on the
JVM side, the texts that cannot be one or cannot hold the members it needs, and
parses the rest once in a vectorized pandas UDF. Where a name is repeated within an
object, the last value counts, except that ``payload_fields`` lists every type.
Half a surrogate pair, which no stored text can hold, becomes U+FFFD.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ..functions.payload import Members, Number, json_object, looks_like_object, plain_text

INTEGER = re.compile(r"-?[0-9]{1,19}")


def may_name(member: str) -> Column:
    """Whether the payload can have a member of this name (written plainly, or with escapes)."""
    return F.col("payload").contains(member) | F.col("payload").contains("\\")


# ---------------------------------------------------------------- fields


def _type_of(value) -> str:
    if value is None:
        return "null"
    kinds = ((Number, "number"), (str, "string"), (bool, "boolean"), (Members, "object"))
    return next((name for kind, name in kinds if isinstance(value, kind)), "array")


@F.pandas_udf(ArrayType(StructType().add("field", "string").add("type", "string")))
def _fields(payloads: pd.Series) -> pd.Series:
    return payloads.map(
        lambda text: [
            {"field": field, "type": kind}
            for field, kind in sorted({(plain_text(name), _type_of(value)) for name, value in json_object(text) or ()})
        ]
    )


def payload_fields(log: DataFrame) -> DataFrame:
    """Per channel, each top-level field of its JSON objects, by type of value, and the messages that have it."""
    return (
        log.where(looks_like_object("payload"))
        .select("channel", F.inline(_fields("payload")))
        .groupBy("channel", "field", "type")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


# ---------------------------------------------------------------- order lines


def _lines_of(text: str) -> list[dict]:
    order = dict(json_object(text) or ()).get("order")
    order = dict(order) if isinstance(order, Members) else {}
    order_id, items = order.get("id"), order.get("items")
    if type(order_id) is not str or type(items) is not list:
        return []
    lines = []
    for line, item in enumerate(items):
        item = dict(item) if isinstance(item, Members) else {}
        sku, qty = item.get("sku"), item.get("qty")
        if type(sku) is str and isinstance(qty, Number) and INTEGER.fullmatch(qty) and -(2**63) <= int(qty) < 2**63:
            lines.append({"order_id": plain_text(order_id), "line": line, "sku": plain_text(sku), "qty": int(qty)})
    return lines


@F.pandas_udf(ArrayType(StructType().add("order_id", "string").add("line", "integer").add("sku", "string").add("qty", "long")))
def _order_lines(payloads: pd.Series) -> pd.Series:
    return payloads.map(_lines_of)


def order_lines(log: DataFrame) -> DataFrame:
    """One row per item of every order message, redelivered copies counted once.

    Copies are told by a digest of the payload, so that the text itself is not shuffled.
    Items without a text ``sku`` or a 64-bit integer ``qty`` give no line but keep their place.
    """
    orders = log.where(looks_like_object("payload") & may_name("order") & may_name("items"))
    return (
        orders.select(
            "channel", "timetoken", "publisher", "subscription",
            F.sha2("payload", 256).alias("digest"), _order_lines("payload").alias("lines"),
        )
        .where(F.size("lines") > 0)
        .dropDuplicates(["channel", "timetoken", "publisher", "subscription", "digest"])
        .select(F.inline("lines"), "channel", "timetoken")
    )


# ---------------------------------------------------------------- device readings


def _reading_of(text: str) -> dict:
    members = dict(json_object(text) or ())
    temp, bat, ok = members.get("temp"), members.get("bat"), members.get("ok")
    if isinstance(temp, Number) and isinstance(bat, Number) and isinstance(ok, bool):
        return {"temp": float(temp), "bat": float(bat), "ok": ok}
    return {"temp": None, "bat": None, "ok": None}


@F.pandas_udf(StructType().add("temp", "double").add("bat", "double").add("ok", "boolean"))
def _reading(payloads: pd.Series) -> pd.DataFrame:
    readings = pd.DataFrame([_reading_of(text) for text in payloads], columns=["temp", "bat", "ok"])
    return readings.astype({"temp": "float64", "bat": "float64", "ok": "boolean"})


def readings(messages: DataFrame, *more: Column) -> DataFrame:
    """Telemetry readings of known publishers: objects with numbers ``temp`` and ``bat`` and a boolean ``ok``.

    ``more`` are further columns of the messages to keep.
    """
    able = looks_like_object("payload") & may_name("temp") & may_name("bat") & may_name("ok")
    return (
        messages.where(F.col("publisher").isNotNull() & able)
        .select("publisher", "timetoken", "payload", *more, _reading("payload").alias("reading"))
        .where("reading.ok IS NOT NULL")
        .select("*", "reading.*")
        .drop("reading")
    )


def latest_reading(rows: DataFrame) -> DataFrame:
    """Per publisher the reading with the greatest timetoken, then the greatest payload by its bytes."""
    newest = F.max(F.struct("timetoken", "payload", "temp", "bat", "ok")).alias("newest")
    return rows.groupBy("publisher").agg(newest).select("publisher", "newest.*")


# ---------------------------------------------------------------- presence


def _occupancy_of(text: str) -> int | None:
    members = dict(json_object(text) or ())
    action, occupancy = members.get("action"), members.get("occupancy")
    if type(action) is str and isinstance(occupancy, Number) and INTEGER.fullmatch(occupancy):
        return int(occupancy) if -(2**63) <= int(occupancy) < 2**63 else None
    return None


@F.pandas_udf(LongType())
def _occupancy(payloads: pd.Series) -> pd.Series:
    return pd.Series([_occupancy_of(text) for text in payloads], dtype="Int64")


def presence(messages: DataFrame) -> DataFrame:
    """Presence messages: objects with a text ``action`` and a 64-bit integer ``occupancy``."""
    able = looks_like_object("payload") & may_name("action") & may_name("occupancy")
    return messages.where(able).select("channel", "timetoken", _occupancy("payload").alias("occupancy")).where("occupancy IS NOT NULL")
