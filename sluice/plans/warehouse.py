"""Warehouse table jobs: scans with declared types, print sinks, copies, limits and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import csv_record, json_record
from sluice.functions.render import print_line
from sluice.operators.conform import conform
from sluice.operators.dedup import dedup_messages
from sluice.operators.project import limit_rows, take_rows
from sluice.plans.common import READINGS_SCHEMA, USER_SCHEMA, new_tables, table_path
from sluice.plans.printing import write_lines
from sluice.sinks import tables
from sluice.sources.topics import read_topic, stream_topic
from sluice.streaming.runner import job_dir, run_available

# SQL (DuckDB, tables registered as views under their names) stating
# what the queries below return, for checking them.

# topic_scan: every message of the CSV sensor topic, copies included.
TOPIC_MESSAGES_SQL = "SELECT msg_id, topic, publish_time, msg_key, value FROM sensor_csv_topic"

# message_dedup: one row per message id; redelivered copies repeat every column.
DISTINCT_MESSAGES_SQL = "SELECT DISTINCT msg_id, topic, publish_time, msg_key, value FROM sensor_csv_topic"

# sensor_first_rows: the first 100 readings by time, tag, quality, value; nulls first, NaN after numbers.
FIRST_READINGS_SQL = """
SELECT time_stamp, value, quality_stamp, tag_id FROM sensor_readings
ORDER BY time_stamp NULLS FIRST, tag_id NULLS FIRST, quality_stamp NULLS FIRST,
         isnan(value) NULLS FIRST, value NULLS FIRST
LIMIT 100
"""

# conform_schema: the user table with its declared types.
DECLARED_USERS_SQL = "SELECT CAST(id AS INTEGER) AS id, name, age FROM user_info"

# warehouse_to_print: one print line per user.
USER_PRINT_LINES_SQL = """
SELECT CAST(id AS INTEGER) AS id,
       '+I[' || CAST(id AS VARCHAR) || ', ' || coalesce(name, 'null') || ', '
             || coalesce(CAST(age AS VARCHAR), 'null') || ']' AS line
FROM user_info
"""

# csv_export: one CSV record per user; text quoted only when it needs it.
USER_CSV_RECORDS_SQL = r"""
SELECT id,
       CAST(id AS VARCHAR) || ',' ||
       CASE WHEN name IS NULL THEN '\N'
            WHEN name = '' OR name = '\N' OR regexp_matches(name, '[,"\r\n]|^[\s\p{Z}\x{85}]|[\s\p{Z}\x{85}]$')
                 THEN '"' || replace(name, '"', '""') || '"'
            ELSE name END || ',' ||
       coalesce(CAST(age AS VARCHAR), '\N') AS line
FROM user_info
"""

# json_export: one compact JSON object per user, nulls written out.
USER_JSON_RECORDS_SQL = """
SELECT id, CAST(json_object('id', id, 'name', name, 'age', age) AS VARCHAR) AS json FROM user_info
"""


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse readings table with its declared columns and types."""
    return conform(spark.read.parquet(table_path(folder, "sensor_readings")), READINGS_SCHEMA)


def users(spark: SparkSession, folder: str) -> DataFrame:
    """The user table as declared (``id INT``); an id beyond INT fails the job."""
    return conform(spark.read.parquet(table_path(folder, "user_info")), USER_SCHEMA)


def reading_lines(rows: DataFrame) -> DataFrame:
    """``+I[time_stamp, value, quality_stamp, tag_id]`` per reading."""
    line = print_line(
        [
            (F.col("time_stamp"), "timestamp_ntz"),
            (F.col("value"), "double"),
            (F.col("quality_stamp"), "int"),
            (F.col("tag_id"), "int"),
        ]
    )
    return rows.select(line.alias("line"))


def first_rows(rows: DataFrame, n: int = 100) -> DataFrame:
    """A repeatable first ``n`` rows: ordered by time, tag, quality and value, nulls
    first and NaN after every number.  Planned as a per-partition top-n and a
    merge of those, so no full sort or shuffle of the table."""
    order = [F.col(c).asc_nulls_first() for c in ("time_stamp", "tag_id", "quality_stamp", "value")]
    return limit_rows(rows, n, order_by=order)


# ---------------------------------------------------------------- queries over a folder of tables


def print_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse reading rendered as a print line, written to a lines table."""
    return write_lines(reading_lines(readings(spark, folder)), spark, "print-rows", "line STRING")


def warehouse_to_print(spark: SparkSession, folder: str) -> DataFrame:
    """The user table scanned with its declared schema and printed as ``+I[id, name, age]``."""
    rows = users(spark, folder)
    line = print_line([(F.col("id"), "int"), (F.col("name"), "string"), (F.col("age"), "int")])
    return write_lines(rows.select("id", line.alias("line")), spark, "warehouse-to-print", "id INT, line STRING")


def sensor_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 readings in a fixed order."""
    return first_rows(readings(spark, folder), 100)


def warehouse_copy(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100 readings copied into another existing readings table, bound by position."""
    _, paths = new_tables(spark, "warehouse-copy", target=READINGS_SCHEMA)
    tables.append(take_rows(readings(spark, folder), 100), paths["target"], by="position")
    return tables.read_table(spark, paths["target"])


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The user table's columns given their declared types by name."""
    return users(spark, folder)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """User rows as CSV records ``id,name,age`` for bulk loading."""
    rows = spark.read.parquet(table_path(folder, "user_info"))
    return rows.select("id", csv_record([("id", "int"), ("name", "text"), ("age", "int")]).alias("line"))


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """User rows as compact JSON objects with null fields written out."""
    rows = spark.read.parquet(table_path(folder, "user_info"))
    return rows.select("id", json_record([("id", "int"), ("name", "text"), ("age", "int")]).alias("json"))


def sensor_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Readings as CSV records with microsecond times for bulk loading."""
    rows = readings(spark, folder)
    record = csv_record([("time_stamp", "time"), ("value", "double"), ("quality_stamp", "int"), ("tag_id", "int")])
    return rows.select(record.alias("line"))


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV sensor topic with redelivered copies dropped: one row per message id."""
    return dedup_messages(read_topic(spark, table_path(folder, "sensor_csv_topic")))


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV sensor topic read as a stream from its earliest message into a raw message table.

    Uses Spark's file sink, whose commit log makes the output exactly-once
    across restarts; nothing is decoded or filtered.
    """
    root = job_dir(spark, "topic-scan")
    messages = stream_topic(spark, table_path(folder, "sensor_csv_topic"))
    run_available(messages.writeStream.format("parquet").option("path", f"{root}/messages"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/messages")
