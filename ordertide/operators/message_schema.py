"""Which fields and JSON types messages really carry."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MEMBERS = T.ArrayType(T.StructType().add("field", "string").add("json_type", "string"))
_ARROW_MEMBERS = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))


class _Members(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are told apart by how they are written, and need not be converted.
_DECODER = json.JSONDecoder(
    object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)
_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", _Members: "object", list: "array"}


def json_members(payload: str | None) -> list[tuple[str, str]] | None:
    """The distinct (name, JSON type) pairs of a JSON object's members, sorted; null for anything else.

    Text nested too deeply for the parser counts as broken.  Half of a surrogate pair in a
    name, which no text column can hold, becomes a question mark.
    """
    try:
        members = _DECODER.decode(payload or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, _Members):
        return None
    return sorted({(name.encode(errors="replace").decode(), _TYPES[type(value)]) for name, value in members})


@F.arrow_udf(_MEMBERS)
def _members(payloads: pa.Array) -> pa.Array:
    found = [json_members(payload) for payload in payloads.to_pylist()]
    rows = [None if members is None else [{"field": f, "json_type": t} for f, t in members] for members in found]
    return pa.array(rows, _ARROW_MEMBERS)


def message_schema_profile(messages: DataFrame) -> DataFrame:
    """``topic, field, json_type, messages, objects, first_ts, last_ts`` over messages that are JSON objects.

    ``messages`` has ``topic``, a position, ``event_ts`` and ``payload``; copies of a position
    count once.  ``objects`` counts all JSON objects of the topic, so ``messages`` below it
    shows a field that some of them lack or give another type.

    Messages are first counted by their whole set of members.  Senders use few such sets,
    so little is left to unfold and count by field.
    """
    parsed = messages.select("topic", "kafka_partition", "kafka_offset", "event_ts", _members("payload").alias("members"))
    shapes = (
        parsed.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).where("members is not null")
        .groupBy("topic", "members").agg(
            F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")).checkpoint()
    )
    objects = shapes.groupBy("topic").agg(F.sum("n").alias("objects"))
    fields = shapes.select("topic", F.inline("members"), "n", "first_ts", "last_ts").groupBy("topic", "field", "json_type").agg(
        F.sum("n").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return fields.join(objects, "topic").select("topic", "field", "json_type", "messages", "objects", "first_ts", "last_ts")
