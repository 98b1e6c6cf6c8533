"""Which fields JSON messages carry, and with which types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is no JSON value")


def field_types(payload: bytes | None) -> list[tuple[str, str]] | None:
    """The (path, type) of every field of a JSON object, sorted; None if the payload is anything else.

    Numbers are told apart by how they are written, and their size does not matter.  Of a name that an object
    repeats, the last value counts.  Objects inside arrays are not entered.
    """
    try:
        found = json.loads((payload or b"").decode(), parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)
    except (ValueError, RecursionError):  # the parser follows some thousand levels
        return None
    if not isinstance(found, dict):
        return None
    fields, waiting = set(), [("", found)]
    while waiting:
        prefix, held = waiting.pop()
        for name, value in held.items():
            path = prefix + name.encode("utf-8", "replace").decode()  # half of a surrogate pair is no text
            fields.add((path, _TYPES[type(value)]))
            if isinstance(value, dict):
                waiting.append((f"{path}.", value))
    return sorted(fields)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [field_types(payload) for payload in batch.column("value").to_pylist()]
        rows = [None if f is None else [{"path": p, "type": t} for p, t in f] for f in found]
        out = batch.drop_columns(["value"]).append_column("fields", pa.array(rows, _FIELDS))
        yield out.filter(pa.array([f is not None for f in found], pa.bool_()))


def field_profile(messages: DataFrame) -> DataFrame:
    """Per topic, field path and type: how many messages have it, and when they were first and last published.

    The partitions of a topic count as one.  Copies of a message count once; other payloads than one JSON object do not
    count.  Messages with the same fields are added up first, so what is taken apart is one row for each such set.
    """
    topic = F.regexp_replace("topic", r"-partition-[0-9]+\z", "").alias("topic")
    rows = messages.select("msg_id", topic, "publish_time", "value")
    read = rows.mapInArrow(_read, "msg_id long, topic string, publish_time timestamp_ntz, fields array<struct<path:string,type:string>>")
    alike = read.dropDuplicates(["msg_id"]).groupBy("topic", "fields").agg(
        F.count("*").alias("messages"), F.min("publish_time").alias("first_time"), F.max("publish_time").alias("last_time"))
    each = alike.select("*", F.inline("fields"))
    return each.groupBy("topic", "path", "type").agg(
        F.sum("messages").alias("messages"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
