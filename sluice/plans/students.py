"""Student roster jobs: headerless CSV messages ``name,age,sex`` into tables and print sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import print_line
from sluice.operators.decode import STUDENT_CSV_FIELDS, accepted, decode_csv, rejects
from sluice.plans.common import REJECTS_SCHEMA, STUDENT_SCHEMA, new_tables, table_path
from sluice.plans.printing import stream_lines
from sluice.sinks import tables
from sluice.sources.topics import read_topic, stream_topic
from sluice.streaming.ingest import ingest_batch_writer
from sluice.streaming.runner import run_available

STUDENT_COLUMNS = ["name", "age", "sex"]


def decode_students(messages: DataFrame) -> DataFrame:
    """Headerless CSV student records by position; a leading byte-order mark is dropped."""
    return decode_csv(messages, STUDENT_CSV_FIELDS, drop_bom=True)


def student_rows(spark: SparkSession, topic: str) -> DataFrame:
    """Accepted student messages of a topic, copies included, with their message id."""
    return accepted(decode_students(read_topic(spark, topic))).select("msg_id", *STUDENT_COLUMNS)


def student_lines(rows: DataFrame) -> DataFrame:
    """Print lines ``+I[name, age, sex]`` of decoded student messages."""
    line = print_line([(F.col("name"), "string"), (F.col("age"), "int"), (F.col("sex"), "string")])
    return rows.select("msg_id", line.alias("line"))


def stream_students(spark: SparkSession, topic: str | DataFrame, target: str, quarantine: str, checkpoint: str) -> None:
    """Stream the student topic from its earliest message into an existing student table."""
    writer = ingest_batch_writer(
        decode_students,
        lambda rows: rows.select(*STUDENT_COLUMNS),
        target,
        "students",
        checkpoint,
        quarantine=quarantine,
        bind_by="position",
    )
    run_available(stream_topic(spark, topic).writeStream.foreachBatch(writer), checkpoint)


def insert_by_position(query: DataFrame, target: str) -> str:
    """``INSERT INTO target SELECT ...``: bind query columns to the target's by position.

    Fails before writing anything when the column counts differ.
    """
    return tables.append(query, target, by="position")


# ---------------------------------------------------------------- queries over a folder of tables


def student_csv_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted student message as (msg_id, name, age, sex)."""
    return student_rows(spark, table_path(folder, "student_topic"))


def student_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Student messages that cannot be decoded, once per message id, written to a quarantine table."""
    bad = rejects(decode_students(read_topic(spark, table_path(folder, "student_topic"))))
    _, paths = new_tables(spark, "student-csv-rejects", quarantine=REJECTS_SCHEMA)
    tables.append(bad.dropDuplicates(["msg_id"]), paths["quarantine"])
    return tables.read_table(spark, paths["quarantine"])


def student_csv_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the student topic into a typed student table; returns its final content."""
    root, paths = new_tables(spark, "student-csv-to-table", students=STUDENT_SCHEMA, quarantine=REJECTS_SCHEMA)
    stream_students(
        spark, table_path(folder, "student_topic"), paths["students"], paths["quarantine"], f"{root}/checkpoint"
    )
    return tables.read_table(spark, paths["students"])


def student_csv_to_print(spark: SparkSession, folder: str) -> DataFrame:
    """Stream student messages to a print sink as ``+I[name, age, sex]`` lines."""
    return stream_lines(
        spark, table_path(folder, "student_topic"), decode_students, student_lines, "student-csv-to-print",
        "msg_id BIGINT, line STRING",
    )


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded student rows inserted by position into ``(student_name, student_age, gender)``."""
    _, paths = new_tables(
        spark, "insert-select", target="student_name STRING, student_age INT, gender STRING"
    )
    query = student_rows(spark, table_path(folder, "student_topic")).select(*STUDENT_COLUMNS)
    insert_by_position(query, paths["target"])
    return tables.read_table(spark, paths["target"])
