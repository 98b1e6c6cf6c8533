"""Sensor ingestion jobs: CSV and JSON sensor topics into the readings table.

Every job decodes with the same stateless expressions (no shuffle), so the
streaming jobs, the batch backfill and the decode queries agree row for row.
A streaming job processes whatever the topic holds when it runs and records
its position in the checkpoint; the next run continues from there.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import print_line
from sluice.functions.times import microseconds_between, parse_local_time
from sluice.operators.decode import (
    SENSOR_CSV_FIELDS,
    SENSOR_JSON_FIELDS,
    REASON,
    accepted,
    decode_csv,
    decode_json,
    rejects,
)
from sluice.operators.dedup import dedup_messages
from sluice.operators.grid import on_grid
from sluice.operators.project import project_columns, select_all
from sluice.plans.printing import stream_lines
from sluice.plans.common import (
    HOUR_PARTS_SCHEMA,
    KEYED_READINGS_SCHEMA,
    READINGS_SCHEMA,
    REJECTS_SCHEMA,
    new_tables,
    table_path,
)
from sluice.sinks import tables
from sluice.sinks.records import check_format, encode_records, load_records
from sluice.sources.topics import read_topic, stream_topic
from sluice.streaming.ingest import existing_keys, ingest_batch_writer
from sluice.streaming.runner import run_all_available, run_available

READING_COLUMNS = ["time_stamp", "value", "quality_stamp", "tag_id"]


# ---------------------------------------------------------------- decoders


def decode_sensor_csv(
    messages: DataFrame, time_patterns: tuple[str, ...] = (), value_col: str = "value"
) -> DataFrame:
    """CSV sensor records ``table_name,time_stamp,value,quality_stamp,tag_id`` by position.

    The time may also have one of ``time_patterns``, such as ``MM/dd/yyyy HH:mm:ss``.
    """
    fields = [replace(f, time_patterns=time_patterns) if f.kind == "time" else f for f in SENSOR_CSV_FIELDS]
    return decode_csv(messages, fields, value_col)


def decode_sensor_json(messages: DataFrame) -> DataFrame:
    """JSON sensor objects by exact field name; the time stays text.

    Accepted objects whose ``TimeStamp`` is present but not a valid time are
    still decoded here; the readings jobs reject them with ``bad_time``.
    """
    return decode_json(messages, SENSOR_JSON_FIELDS)


def decode_sensor_json_readings(messages: DataFrame) -> DataFrame:
    """JSON sensor objects as readings: fields renamed, time parsed.

    ``reject_reason`` gains ``bad_time`` for an accepted object whose
    ``TimeStamp`` text is not a valid zone-less time.
    """
    d = decode_sensor_json(messages)
    parsed = parse_local_time(F.col("TimeStamp"))
    reason = F.when(
        F.col("reject_reason").isNull() & F.col("TimeStamp").isNotNull() & parsed.isNull(), F.lit("bad_time")
    ).otherwise(F.col("reject_reason"))
    return d.select(
        *[c for c in d.columns if c not in ("TagId", "QualityStamp", "TimeStamp", "Value", "reject_reason")],
        parsed.alias("time_stamp"),
        F.col("Value").alias("value"),
        F.col("QualityStamp").alias("quality_stamp"),
        F.col("TagId").alias("tag_id"),
        reason.alias("reject_reason"),
    )


def readings_of(rows: DataFrame) -> DataFrame:
    """The readings columns of decoded sensor rows; ``table_name`` is dropped."""
    return project_columns(rows, READING_COLUMNS)


def keyed_readings_of(rows: DataFrame) -> DataFrame:
    return rows.select("msg_id", *READING_COLUMNS)


# ---------------------------------------------------------------- jobs


def sensor_lines(rows: DataFrame) -> DataFrame:
    """Print lines ``+I[TagId, QualityStamp, TimeStamp, Value]`` of decoded JSON sensor messages."""
    rows = select_all(rows, "sensor_json")
    line = print_line(
        [(F.col("TagId"), "int"), (F.col("QualityStamp"), "int"), (F.col("TimeStamp"), "string"), (F.col("Value"), "double")]
    )
    return rows.select("msg_id", line.alias("line"))


def stream_readings(
    spark: SparkSession,
    topic: str | DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    decoder=decode_sensor_csv,
    stream: str = "csv",
    fail_fast: bool = False,
    max_files_per_trigger: int | None = 1000,
    record_format: str | None = None,
) -> None:
    """Stream a sensor topic from its earliest message into an existing readings table.

    Columns are bound to the target by position; rejected messages go to the
    quarantine table with their reason (or, with ``fail_fast``, stop the job).
    With a ``record_format`` (csv or json) the target is loaded from text
    records: rows are encoded and read back in that format.
    """
    if record_format is not None:
        check_format(record_format)

    def shape(rows: DataFrame) -> DataFrame:
        readings = readings_of(rows)
        if record_format is None:
            return readings
        return load_records(encode_records(readings, record_format), READINGS_SCHEMA, record_format)

    messages = stream_topic(spark, topic, max_files_per_trigger=max_files_per_trigger)
    writer = ingest_batch_writer(
        decoder, shape, target, stream, checkpoint, quarantine=quarantine, bind_by="position", fail_fast=fail_fast
    )
    run_available(messages.writeStream.foreachBatch(writer), checkpoint)


def stream_readings_once(
    spark: SparkSession,
    topic: str | DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    decoder=decode_sensor_csv,
    stream: str = "csv",
    max_files_per_trigger: int | None = 1000,
    derive: Callable[[DataFrame, str], None] | None = None,
) -> None:
    """Stream a sensor topic into a readings table keyed by ``msg_id``, exactly once.

    A redelivered message, a replayed batch or a rerun from a new checkpoint
    adds nothing for a message id the target already holds.  ``derive`` gets the
    rows that each batch adds and the label of their load.
    """
    messages = stream_topic(spark, topic, max_files_per_trigger=max_files_per_trigger)
    writer = ingest_batch_writer(
        decoder,
        keyed_readings_of,
        target,
        stream,
        checkpoint,
        quarantine=quarantine,
        bind_by="name",
        unique_key="msg_id",
        derive=derive,
    )
    run_available(messages.writeStream.foreachBatch(writer), checkpoint)


def backfill_readings(
    spark: SparkSession, topic: str, target: str, quarantine: str, decoder=decode_sensor_csv
) -> str:
    """Reload a whole sensor topic into the readings table in one batch run.

    Same decoding and rows as the streaming job; returns the load label.  The topic is
    decoded once for the rows and once for the rejects, which needs no room for a copy of it.
    """
    decoded = decoder(read_topic(spark, topic))
    label = tables.append(readings_of(accepted(decoded)), target, by="position")
    tables.write_load(rejects(decoded).dropDuplicates(["msg_id"]), quarantine, label)
    return label


def hour_parts(rows: DataFrame) -> DataFrame:
    """Readings of each tag and hour as parts (``HOUR_PARTS_SCHEMA``) that ``hourly_summary`` adds up.

    Readings without a tag or time belong to no hour.  Null and NaN values count as readings only.
    """
    valid = F.when(~F.isnan("value"), F.col("value"))
    return (
        rows.where("tag_id IS NOT NULL AND time_stamp IS NOT NULL")
        .withColumn("_valid", valid)
        .groupBy("tag_id", _hour(F.col("time_stamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count("_valid").alias("valid"), F.sum("_valid").alias("total"),
             F.min("_valid").alias("min_value"), F.max("_valid").alias("max_value"))
    )


def _hour(time: Column) -> Column:
    # Cut as text: date_trunc would pass through the session's time zone.
    return F.concat(F.substring(time.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def stream_hour_parts(
    spark: SparkSession, topic: str | DataFrame, readings: str, parts: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = 1000,
) -> None:
    """Stream CSV sensor messages into a keyed readings table and keep its hourly parts beside it.

    Each batch adds the parts of its new readings, so a late reading changes its own hour
    without anything stored being read or rewritten.  ``tables.compact`` merges the parts' files.
    """
    def add_parts(rows: DataFrame, label: str) -> None:
        tables.write_load(hour_parts(rows), parts, label)

    stream_readings_once(spark, topic, readings, quarantine, checkpoint, derive=add_parts,
                         max_files_per_trigger=max_files_per_trigger)


def hourly_summary(spark: SparkSession, parts: str) -> DataFrame:
    """One row per tag and hour from a table of hourly parts: counts, mean, least and greatest value."""
    summed = tables.read_table(spark, parts).groupBy("tag_id", "hour").agg(
        F.sum("readings").alias("readings"), F.sum("valid").alias("valid"), F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    mean = F.when(F.col("valid") > 0, F.col("total") / F.col("valid"))
    return summed.select("tag_id", "hour", "readings", "valid", mean.alias("avg_value"), "min_value", "max_value")


def replay_quarantine(spark: SparkSession, quarantine: str, target: str, time_pattern: str) -> str:
    """Retry quarantined CSV sensor messages, whose time may now also have the form ``time_pattern``.

    Messages that decode are added to the readings table keyed by ``msg_id`` and leave the
    quarantine; the others stay as they are.  Returns the label of the added load.  The
    readings come first: a run that stops between the two steps is finished by the next
    one, which finds the readings stored and only clears the quarantine.
    """
    loads = tables.current_loads(spark, quarantine)
    stored = tables.read_table(spark, quarantine, with_load=True).where(F.col(tables.LOAD_COLUMN).isin(loads))
    decoded = decode_sensor_csv(stored.drop(tables.LOAD_COLUMN), (time_pattern,), value_col="payload")
    label = tables.new_load_label("replay")
    rows = keyed_readings_of(accepted(decoded)).dropDuplicates(["msg_id"])
    rows = rows.join(existing_keys(target, ["msg_id"], rows, label), "msg_id", "left_anti")
    tables.write_load(rows, target, label, sort_by=["msg_id"])
    if not accepted(decoded).isEmpty():
        left = decoded.where(F.col(REASON).isNotNull()).select("msg_id", "reason", "payload")
        tables.replace_loads(left, quarantine, loads)
    return label


def delivery_report(messages: DataFrame, decoder: Callable[[DataFrame], DataFrame] = decode_sensor_csv) -> DataFrame:
    """Per topic partition and hour of publication: messages, copies, accepted and rejected ones, and delays.

    A delay is the time in microseconds from a reading to its publication.  Copies of a message are dropped once it
    is decoded, when few columns are left to shuffle.
    """
    delay = microseconds_between(F.col("time_stamp"), F.col("publish_time"))
    decoded = decoder(messages).select("msg_id", "topic", _hour(F.col("publish_time")).alias("hour"), F.col(REASON).isNull().alias("ok"),
                                       F.when(F.col(REASON).isNull(), delay).alias("delay"))
    each = decoded.groupBy("msg_id", "topic", "hour", "ok", "delay").agg(F.count("*").alias("rows"))

    def reached_by(share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay)").cast("bigint")

    return each.groupBy("topic", "hour").agg(
        F.count("*").alias("messages"), F.sum(F.col("rows") - 1).alias("copies"), F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"),
        reached_by(0.5).alias("median_delay"), reached_by(0.99).alias("p99_delay"), F.max("delay").alias("max_delay"))


# ---------------------------------------------------------------- queries over a folder of tables


def sensor_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages of both sensor topics arrived in each hour, and how late they came."""
    csv, json = (read_topic(spark, table_path(folder, f"sensor_{kind}_topic")) for kind in ("csv", "json"))
    return delivery_report(csv).union(delivery_report(json, decode_sensor_json_readings))


def sensor_resample(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of a week on a grid of 15 minutes, so that sensors can be compared and charted together."""
    rows = spark.read.parquet(table_path(folder, "sensor_readings"))
    usable = rows.where("value IS NOT NULL AND NOT isnan(value) AND time_stamp != TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return on_grid(usable, datetime(2026, 3, 2), datetime(2026, 3, 9), timedelta(minutes=15))


def project_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted CSV sensor rows projected to the readings columns (``table_name`` dropped)."""
    return readings_of(accepted(decode_sensor_csv(read_topic(spark, table_path(folder, "sensor_csv_topic")))))


def select_all_json_readings(spark: SparkSession, folder: str) -> DataFrame:
    """``SELECT *`` over the decoded JSON sensor table registered under a name; the time stays text."""
    rows = accepted(decode_sensor_json(read_topic(spark, table_path(folder, "sensor_json_topic"))))
    return select_all(rows.select("TagId", "QualityStamp", "TimeStamp", "Value"), "sensor_json")


def sensor_csv_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted CSV sensor message as typed fields, with its message id."""
    d = decode_sensor_csv(read_topic(spark, table_path(folder, "sensor_csv_topic")))
    return accepted(d).select("msg_id", "table_name", *READING_COLUMNS)


def _quarantine(spark: SparkSession, job: str, bad: DataFrame) -> DataFrame:
    _, paths = new_tables(spark, job, quarantine=REJECTS_SCHEMA)
    tables.append(bad, paths["quarantine"])
    return tables.read_table(spark, paths["quarantine"])


def sensor_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """CSV sensor messages that cannot be decoded, once per message id, written to a quarantine table."""
    d = decode_sensor_csv(read_topic(spark, table_path(folder, "sensor_csv_topic")))
    return _quarantine(spark, "sensor-csv-rejects", rejects(d).dropDuplicates(["msg_id"]))


def sensor_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted JSON sensor message by field name; the time stays text."""
    d = decode_sensor_json(read_topic(spark, table_path(folder, "sensor_json_topic")))
    return accepted(d).select("msg_id", "TagId", "QualityStamp", "TimeStamp", "Value")


def sensor_json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """JSON sensor messages that cannot be decoded, once per message id, written to a quarantine table."""
    d = decode_sensor_json(read_topic(spark, table_path(folder, "sensor_json_topic")))
    return _quarantine(spark, "sensor-json-rejects", rejects(d).dropDuplicates(["msg_id"]))


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The text event time of each readable JSON sensor message as a zone-less timestamp.

    One row per message id whose payload is one JSON object; ``ok`` is false
    when the text is present but not a valid time.  Copies of a message are
    identical, so they are dropped after decoding, when the shuffle carries
    four small columns instead of whole payloads.
    """
    d = decode_sensor_json(read_topic(spark, table_path(folder, "sensor_json_topic")))
    readable = d.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == "bad_number"))
    ts = parse_local_time(F.col("TimeStamp"))
    times = readable.select(
        "msg_id",
        F.col("TimeStamp").alias("time_text"),
        ts.alias("time_stamp"),
        (F.col("TimeStamp").isNull() | ts.isNotNull()).alias("ok"),
    )
    return dedup_messages(times)


def _stream_job(spark: SparkSession, folder: str, job: str, topic_name: str, decoder, stream: str, **kw) -> dict:
    root, paths = new_tables(spark, job, readings=READINGS_SCHEMA, quarantine=REJECTS_SCHEMA)
    stream_readings(
        spark,
        table_path(folder, topic_name),
        paths["readings"],
        paths["quarantine"],
        f"{root}/checkpoint-{stream}",
        decoder=decoder,
        stream=stream,
        **kw,
    )
    return paths


def sensor_csv_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV sensor topic into a readings table; returns the rows the job appended."""
    paths = _stream_job(spark, folder, "sensor-csv-to-warehouse", "sensor_csv_topic", decode_sensor_csv, "csv")
    return tables.read_table(spark, paths["readings"])


def json_stream_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV sensor topic into a readings table that is loaded from JSON records."""
    paths = _stream_job(spark, folder, "json-stream-to-warehouse", "sensor_csv_topic", decode_sensor_csv, "csv",
                        record_format="json")
    return tables.read_table(spark, paths["readings"])


def sensor_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly summary of every sensor tag, kept up to date by the CSV sensor stream."""
    root, paths = new_tables(spark, "sensor-hourly-summary", readings=KEYED_READINGS_SCHEMA, parts=HOUR_PARTS_SCHEMA,
                             quarantine=REJECTS_SCHEMA)
    stream_hour_parts(spark, table_path(folder, "sensor_csv_topic"), paths["readings"], paths["parts"],
                      paths["quarantine"], f"{root}/checkpoint")
    return hourly_summary(spark, paths["parts"])


def sensor_json_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSON sensor topic into a readings table; returns the rows the job appended."""
    paths = _stream_job(
        spark, folder, "sensor-json-to-warehouse", "sensor_json_topic", decode_sensor_json_readings, "json"
    )
    return tables.read_table(spark, paths["readings"])


def sensor_topics_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Both sensor topics streamed at once into one readings table, each with its own checkpoint.

    The source of each row is told by its load label (``csv-…`` or ``json-…``).
    """
    root, paths = new_tables(
        spark,
        "sensor-topics-to-warehouse",
        readings=READINGS_SCHEMA,
        csv_quarantine=REJECTS_SCHEMA,
        json_quarantine=REJECTS_SCHEMA,
    )
    writers = []
    for topic, decoder, stream in (
        ("sensor_csv_topic", decode_sensor_csv, "csv"),
        ("sensor_json_topic", decode_sensor_json_readings, "json"),
    ):
        writer = ingest_batch_writer(
            decoder, readings_of, paths["readings"], stream, f"{root}/checkpoint-{stream}", quarantine=paths[f"{stream}_quarantine"],
            bind_by="position",
        )
        messages = stream_topic(spark, table_path(folder, topic))
        writers.append((messages.writeStream.foreachBatch(writer), f"{root}/checkpoint-{stream}"))
    run_all_available(writers)
    rows = tables.read_table(spark, paths["readings"], with_load=True)
    return rows.select(*READING_COLUMNS, F.split(F.col(tables.LOAD_COLUMN), "-").getItem(0).alias("source"))


def sensor_csv_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole CSV sensor topic reloaded into a readings table in one batch run."""
    _, paths = new_tables(spark, "sensor-csv-backfill", readings=READINGS_SCHEMA, quarantine=REJECTS_SCHEMA)
    backfill_readings(spark, table_path(folder, "sensor_csv_topic"), paths["readings"], paths["quarantine"])
    return tables.read_table(spark, paths["readings"])


def _once_job(spark: SparkSession, folder: str, job: str, topic_name: str, decoder, stream: str) -> DataFrame:
    root, paths = new_tables(spark, job, readings=KEYED_READINGS_SCHEMA, quarantine=REJECTS_SCHEMA)
    stream_readings_once(
        spark,
        table_path(folder, topic_name),
        paths["readings"],
        paths["quarantine"],
        f"{root}/checkpoint-{stream}",
        decoder=decoder,
        stream=stream,
    )
    return tables.read_table(spark, paths["readings"])


def sensor_csv_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """CSV sensor messages streamed into a table keyed by message id, each landing once."""
    return _once_job(spark, folder, "sensor-csv-exactly-once", "sensor_csv_topic", decode_sensor_csv, "csv")


def sensor_json_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """JSON sensor messages streamed into a table keyed by message id, each landing once."""
    return _once_job(
        spark, folder, "sensor-json-exactly-once", "sensor_json_topic", decode_sensor_json_readings, "json"
    )


def sensor_csv_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV ingestion in fail-fast mode: the first malformed message stops the job.

    Returns one row describing the run: whether it stopped, the error it
    stopped with, and the rows the target held afterwards (loads committed
    before the failing batch stay; the failing batch writes nothing).
    """
    root, paths = new_tables(spark, "sensor-csv-fail-fast", readings=READINGS_SCHEMA, quarantine=REJECTS_SCHEMA)
    error = None
    try:
        stream_readings(
            spark,
            table_path(folder, "sensor_csv_topic"),
            paths["readings"],
            paths["quarantine"],
            f"{root}/checkpoint-csv",
            fail_fast=True,
        )
    except Exception as exc:
        cause = re.search(r"malformed message -?[0-9]+: [a-z_]+", str(exc))
        if cause is None:
            raise
        error = cause.group(0)  # the stop is the expected outcome on dirty input
    written = tables.read_table(spark, paths["readings"]).agg(F.count(F.lit(1)).alias("rows_written"))
    return written.select(
        F.lit(error is not None).alias("stopped"),
        F.lit(error).cast("string").alias("error"),
        F.col("rows_written"),
    )


def sensor_json_to_print(spark: SparkSession, folder: str) -> DataFrame:
    """JSON sensor messages streamed to a print sink as ``+I[TagId, QualityStamp, TimeStamp, Value]``."""
    return stream_lines(
        spark, table_path(folder, "sensor_json_topic"), decode_sensor_json, sensor_lines, "sensor-json-to-print",
        "msg_id BIGINT, line STRING",
    )


# sensor_resample: the latest usable reading of each tag at every quarter of an hour of the week (DuckDB).
READINGS_ON_GRID_SQL = """
WITH usable AS (
    SELECT tag_id, time_stamp, max(value) AS value FROM sensor_readings
    WHERE value IS NOT NULL AND NOT isnan(value) AND time_stamp <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY ALL
), grid AS (
    SELECT tag_id, unnest(generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-09 00:00:00', INTERVAL 15 MINUTE)) AS grid_time
    FROM (SELECT DISTINCT tag_id FROM usable)
)
SELECT g.tag_id, g.grid_time, u.value, u.time_stamp AS read_at
FROM grid g ASOF JOIN usable u ON g.tag_id = u.tag_id AND u.time_stamp <= g.grid_time
"""
