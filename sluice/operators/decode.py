"""Payload decoders with reject routing.

Each decoder adds typed columns and a ``reject_reason`` column to a DataFrame
of messages; ``reject_reason`` is null for an accepted message.  The decoders
are stateless column expressions, so they run unchanged on a batch table or a
stream and add no shuffle.  ``accepted`` and ``rejects`` split the result.

Reject reasons, in the order they are checked:

* ``empty``: null or zero-length payload;
* ``encoding``: not valid UTF-8;
* ``field_count`` (CSV): not exactly the declared number of fields, or a
  record that does not parse (unclosed quote, text after a closing quote);
* ``malformed`` (JSON): not exactly one JSON object;
* then the fields in order: ``bad_time`` for a time, ``bad_number`` for a number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.csv import csv_field, csv_tokens
from sluice.functions.json import number_as_written, parse_object, single_json_object
from sluice.functions.numbers import parse_double, parse_int, trim_pad
from sluice.functions.text import is_blank_payload, is_valid_text, strip_bom, strip_line_end
from sluice.functions.times import parse_local_time, parse_time_as

REASON = "reject_reason"
PAYLOAD = "payload"


def one_row_per_input(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``fields``, emitted through a one-element ``inline``.

    Decoded fields are expensive expressions that refer to shared parts (the
    token list, the parsed JSON) many times.  A filter on a plain projection
    would be pushed below it with every reference expanded in place, running
    the shared parts again per reference.  Emitting the fields from a
    generator keeps such filters above it, so each message is decoded once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def _with_payload(messages: DataFrame, value_col: str) -> DataFrame:
    """Rename the raw message bytes to ``payload`` so decoded fields may reuse the name."""
    if value_col == PAYLOAD:
        return messages
    return messages.withColumnRenamed(value_col, PAYLOAD)


@dataclass(frozen=True)
class Field:
    """A declared payload field: its name and how its text is parsed.

    kind is one of ``text``, ``int``, ``bigint``, ``double`` (a decimal number),
    ``double_nan`` (a decimal number or ``NaN``) and ``time`` (zone-less time).
    A time may also have one of ``time_patterns`` (see ``parse_time_as``).
    """

    name: str
    kind: str = "text"
    time_patterns: tuple[str, ...] = ()


# Declared fields of the CSV sensor record, in position order.
SENSOR_CSV_FIELDS = (
    Field("table_name", "text"),
    Field("time_stamp", "time"),
    Field("value", "double_nan"),
    Field("quality_stamp", "int"),
    Field("tag_id", "int"),
)

# Declared fields of the headerless CSV student record.
STUDENT_CSV_FIELDS = (
    Field("name", "text"),
    Field("age", "int"),
    Field("sex", "text"),
)

# Declared fields of the JSON sensor object, matched by exact name.
SENSOR_JSON_FIELDS = (
    Field("TagId", "int"),
    Field("QualityStamp", "int"),
    Field("TimeStamp", "text"),
    Field("Value", "double"),
)


def parse_field_text(text: Column, kind: str) -> Column:
    """Typed value of a field's text; null when the text does not fit the kind."""
    if kind == "text":
        return text
    if kind in ("int", "bigint"):
        return parse_int(text, kind)
    if kind == "double":
        return parse_double(text, allow_nan=False)
    if kind == "double_nan":
        return parse_double(text, allow_nan=True)
    if kind == "time":
        return parse_local_time(text)
    raise ValueError(f"unknown field kind {kind!r}")


def _typed(text: Column, field: Field) -> Column:
    further = [parse_time_as(text, pattern) for pattern in field.time_patterns]
    return F.coalesce(parse_field_text(text, field.kind), *further) if further else parse_field_text(text, field.kind)


def _field_reason(kind: str) -> str | None:
    if kind == "time":
        return "bad_time"
    if kind == "text":
        return None
    return "bad_number"


def _csv_columns(fields: tuple[Field, ...], drop_bom: bool, null_marker: str) -> dict:
    """The decode's column expressions; they name columns only, so they are built once per
    field layout and Spark application and reused for every DataFrame decoded."""
    value = F.col(PAYLOAD)
    record = value.cast("string")
    if drop_bom:
        record = strip_bom(record)
    record = strip_line_end(record)
    tokens = F.col("_csv_tokens")
    texts = [csv_field(F.try_element_at(tokens, F.lit(i + 1)), f.kind, null_marker) for i, f in enumerate(fields)]
    typed = [_typed(F.col(f"_csv_text_{i}"), f) for i, f in enumerate(fields)]
    bad = [F.col(f"_csv_text_{i}").isNotNull() & t.isNull() for i, t in enumerate(typed)]
    reason = (
        F.when(is_blank_payload(value), F.lit("empty"))
        .when(~is_valid_text(value), F.lit("encoding"))
        .when(tokens.isNull() | (F.size(tokens) != len(fields)), F.lit("field_count"))
    )
    for i, f in enumerate(fields):
        why = _field_reason(f.kind)
        if why is not None:
            reason = reason.when(F.col(f"_csv_bad_{i}"), F.lit(why))
    return {
        "tokens": csv_tokens(record).alias("_csv_tokens"),
        "texts": [t.alias(f"_csv_text_{i}") for i, t in enumerate(texts)],
        "typed": [t.alias(f"_csv_val_{i}") for i, t in enumerate(typed)]
        + [b.alias(f"_csv_bad_{i}") for i, b in enumerate(bad)],
        "out": [F.col(f"_csv_val_{i}").alias(f.name) for i, f in enumerate(fields)] + [reason.alias(REASON)],
    }


_COLUMN_CACHE: dict = {}


def cached_columns(spark, key, build):
    """Column expressions for ``key`` in this Spark application, built on first use."""
    full_key = (spark.sparkContext.applicationId, key)
    if full_key not in _COLUMN_CACHE:
        _COLUMN_CACHE[full_key] = build()
    return _COLUMN_CACHE[full_key]


def decode_csv(
    messages: DataFrame,
    fields: tuple[Field, ...] | list[Field],
    value_col: str = "value",
    drop_bom: bool = False,
    null_marker: str = "\\N",
) -> DataFrame:
    """Decode one CSV record per message into typed columns, by position.

    Adds one column per field and ``reject_reason``.  With ``drop_bom`` a
    leading byte-order mark is removed before parsing.  One trailing line end
    (LF, CR or CRLF) is ignored.  The tokens, the field texts and the typed
    values with their failure flags are projected in turn, so each is
    computed once; the generator at the end only refers to them.
    """
    fields = tuple(fields)
    messages = _with_payload(messages, value_col)
    cols = cached_columns(
        messages.sparkSession, ("csv", fields, drop_bom, null_marker), lambda: _csv_columns(fields, drop_bom, null_marker)
    )
    staged = messages.select("*", cols["tokens"]).select("*", *cols["texts"]).select("*", *cols["typed"])
    return one_row_per_input(staged, [c for c in messages.columns if c not in {f.name for f in fields}], cols["out"])


def _json_object_text(value: Column) -> Column:
    return F.trim(value.cast("string"), F.lit(" \t\r\n"))


def _json_columns(fields: tuple[Field, ...]) -> dict:
    """The JSON decode's column expressions, built once per field layout and application."""
    value = F.col(PAYLOAD)
    text = _json_object_text(value)
    names = ", ".join(f"`{f.name}`: STRING" for f in fields)
    parsed = F.col("_json")
    raw = [parsed["v"][f.name] for f in fields]
    typed = [_typed(trim_pad(r), f) if f.kind != "text" else number_as_written(text, f.name, r) for r, f in zip(raw, fields)]
    reason = (
        F.when(is_blank_payload(value), F.lit("empty"))
        .when(~is_valid_text(value), F.lit("encoding"))
        .when(~F.col("_json_object"), F.lit("malformed"))
    )
    for i, f in enumerate(fields):
        why = _field_reason(f.kind)
        if why is not None:
            reason = reason.when(F.col(f"_json_bad_{i}"), F.lit(why))
    return {
        "parsed": parse_object(text, names).alias("_json"),
        "typed": [single_json_object(text, parsed).alias("_json_object")]
        + [t.alias(f"_json_val_{i}") for i, t in enumerate(typed)]
        + [(r.isNotNull() & t.isNull()).alias(f"_json_bad_{i}") for i, (r, t) in enumerate(zip(raw, typed))],
        "out": [F.col(f"_json_val_{i}").alias(f.name) for i, f in enumerate(fields)] + [reason.alias(REASON)],
    }


def decode_json(
    messages: DataFrame,
    fields: tuple[Field, ...] | list[Field],
    value_col: str = "value",
) -> DataFrame:
    """Decode one JSON object per message into typed columns, by exact field name.

    Fields are read as text first (a JSON string as is, any other value as its
    JSON text), then parsed by kind, so a quoted number is accepted and a
    fractional integer is rejected rather than truncated.  Missing fields and
    JSON nulls are null.  Other fields, nested or not, are ignored.
    """
    fields = tuple(fields)
    messages = _with_payload(messages, value_col)
    cols = cached_columns(messages.sparkSession, ("json", fields), lambda: _json_columns(fields))
    staged = messages.select("*", cols["parsed"]).select("*", *cols["typed"])
    return one_row_per_input(staged, [c for c in messages.columns if c not in {f.name for f in fields}], cols["out"])


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted messages, without the reason and raw payload columns."""
    return decoded.where(F.col(REASON).isNull()).drop(REASON, PAYLOAD)


def rejects(decoded: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Rejected messages as ``(msg_id, reason, payload)``; payload is the raw bytes."""
    return decoded.where(F.col(REASON).isNotNull()).select(
        F.col(id_col), F.col(REASON).alias("reason"), F.col(PAYLOAD)
    )


def fail_fast(decoded: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Stop the job at the first rejected message instead of routing it.

    The check is a filter, so Catalyst cannot prune it away even when no
    decoded column is used downstream.
    """
    message = F.concat(
        F.lit("malformed message "), F.col(id_col).cast("string"), F.lit(": "), F.col(REASON)
    )
    stop = F.when(F.col(REASON).isNotNull(), F.raise_error(message))
    return decoded.where(stop.isNull()).drop(REASON, PAYLOAD)
