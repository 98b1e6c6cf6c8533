"""Shared declarations of the ingestion jobs: table schemas and input locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sluice.sinks import tables
from sluice.streaming.runner import job_dir

# Warehouse readings table.
READINGS_SCHEMA = "time_stamp TIMESTAMP_NTZ, value DOUBLE, quality_stamp INT, tag_id INT"
# Readings keyed by the message that carried them (exactly-once targets).
KEYED_READINGS_SCHEMA = "msg_id BIGINT, time_stamp TIMESTAMP_NTZ, value DOUBLE, quality_stamp INT, tag_id INT"
# Readings of an hour and tag in one load, ready to be added up.
HOUR_PARTS_SCHEMA = (
    "tag_id INT, hour TIMESTAMP_NTZ, readings BIGINT, valid BIGINT, total DOUBLE, min_value DOUBLE, max_value DOUBLE"
)
# Quarantine of messages that could not be decoded.
REJECTS_SCHEMA = "msg_id BIGINT, reason STRING, payload BINARY"
# Student table fed from the student topic.
STUDENT_SCHEMA = "name STRING, age INT, sex STRING"
# User table as declared by the change table (INT key).
USER_SCHEMA = "id INT, name STRING, age INT"
# Print sink of a job: a key for each line and the rendered line.
LINES_SCHEMA = "line STRING"


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def new_tables(spark: SparkSession, job: str, **schemas: str) -> tuple[str, dict[str, str]]:
    """A fresh job folder with empty tables of the given schemas; returns (folder, paths)."""
    root = job_dir(spark, job)
    paths = {}
    for name, schema in schemas.items():
        path = f"{root}/{name}"
        tables.create_table(spark, path, schema)
        paths[name] = path
    return root, paths
