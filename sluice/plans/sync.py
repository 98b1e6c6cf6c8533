"""Replication of every table in a change log, without declaring the tables beforehand.

Each source table gets a target table of its own, made when its first change arrives.  A row keeps its
fields as a map, so fields that a source table gains later need no change of the target.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import parse_object, single_json_object
from sluice.functions.numbers import parse_int
from sluice.functions.text import is_blank_payload, is_valid_text
from sluice.operators import changelog as cl
from sluice.operators.decode import PAYLOAD, REASON, rejects
from sluice.plans.common import REJECTS_SCHEMA, table_path
from sluice.sinks import tables
from sluice.sources.topics import stream_topic
from sluice.streaming.ingest import load_label, new_rejects
from sluice.streaming.runner import job_dir, run_available

# The last change of each id in every batch, deletions included.
TARGET_SCHEMA = "id BIGINT, is_add BOOLEAN, fields MAP<STRING, STRING>, _seq BIGINT, _step INT"

_ENVELOPE = "op: STRING, before: MAP<STRING, STRING>, after: MAP<STRING, STRING>, source: STRUCT<db: STRING, `table`: STRING>, seq: BIGINT"


def decode_any_change(messages: DataFrame) -> DataFrame:
    """Change envelopes of all tables, with whole images as maps of text.

    Adds ``op``, ``seq``, ``db``, ``table_name``, ``before``, ``after``, ``before_id``, ``after_id`` and ``reject_reason``:
    ``malformed``, ``no_table``, ``no_before``, ``no_after`` or ``no_id``, for an image that the operation needs.
    """
    text = F.trim(F.col(PAYLOAD).cast("string"), F.lit(" \t\r\n"))
    read = messages.withColumnRenamed("value", PAYLOAD).withColumn("_env", parse_object(text, _ENVELOPE))
    env = F.col("_env.v")
    readable = (~is_blank_payload(F.col(PAYLOAD)) & is_valid_text(F.col(PAYLOAD)) & single_json_object(text, F.col("_env"))
                & env["op"].isin(*cl.OPS) & env["seq"].isNotNull())
    ids = [parse_int(env[side]["id"], "bigint", trim=False).alias(f"{side}_id") for side in ("before", "after")]
    fields = read.select("msg_id", PAYLOAD, F.coalesce(readable, F.lit(False)).alias("_readable"), env["op"].alias("op"), env["seq"].alias("seq"),
                         env["source"]["db"].alias("db"), env["source"]["table"].alias("table_name"), env["before"].alias("before"), env["after"].alias("after"), *ids)
    takes, gives = F.col("op").isin("u", "d"), F.col("op").isin("r", "c", "u")
    reason = (
        F.when(~F.col("_readable"), "malformed")
        .when(F.col("db").isNull() | F.col("table_name").isNull(), "no_table")
        .when(takes & F.col("before").isNull(), "no_before")
        .when(gives & F.col("after").isNull(), "no_after")
        .when((takes & F.col("before_id").isNull()) | (gives & F.col("after_id").isNull()), "no_id")
    )
    # A message without a value only marks a deleted key.
    return fields.where(F.col(PAYLOAD).isNotNull()).withColumn(REASON, reason).drop("_readable")


def last_changes(decoded: DataFrame) -> DataFrame:
    """The last change of every ``db``, ``table_name`` and ``id``: what was added, or that the row was taken away."""
    def row(side: str, adds: bool, step: int) -> Column:
        return F.struct(F.col(f"{side}_id").alias("id"), F.lit(adds).alias("is_add"), F.when(F.lit(adds), F.col(side)).alias("fields"),
                        F.col("seq").alias("_seq"), F.lit(step).alias("_step"))

    taken, given = row("before", False, 0), row("after", True, 1)
    rows = F.when(F.col("op") == "u", F.array(taken, given)).when(F.col("op") == "d", F.array(taken)).otherwise(F.array(given))
    changes = decoded.where(F.col(REASON).isNull()).select("db", "table_name", F.inline(rows))
    last = F.max_by(F.struct("is_add", "fields", "_seq", "_step"), F.struct("_seq", "_step")).alias("_last")
    return changes.groupBy("db", "table_name", "id").agg(last).select("db", "table_name", "id", "_last.*")


def target_path(root: str, database: str, table: str) -> str:
    """The target of a source table; names are escaped, so any name is a folder of its own."""
    return f"{root.rstrip('/')}/" + "@".join(quote(name, safe="").replace(".", "%2E") for name in (database, table))


def stream_all_tables(spark: SparkSession, topic: str | DataFrame, root: str, quarantine: str, checkpoint: str) -> None:
    """Stream a change log into one target table for each source table, below the folder ``root``.

    A batch adds the last change of each id with its log position, and readers take the newest, so late, repeated
    and replayed changes do no harm.  Changes that cannot be read go to the quarantine table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session, label = batch.sparkSession, load_label(batch.sparkSession, "changes", checkpoint, batch_id)
        decoded = decode_any_change(batch).persist()
        last = last_changes(decoded).persist()
        try:
            tables.write_load(new_rejects(rejects(decoded), quarantine, label), quarantine, label)
            for database, table in last.select("db", "table_name").distinct().collect():
                path = target_path(root, database, table)
                if not tables.exists(session, path):
                    tables.create_table(session, path, TARGET_SCHEMA)
                own = last.where((F.col("db") == database) & (F.col("table_name") == table))
                tables.write_load(own.drop("db", "table_name"), path, label, sort_by=["id"])
        finally:
            last.unpersist()
            decoded.unpersist()

    run_available(stream_topic(spark, topic).writeStream.foreachBatch(write), checkpoint)


def synced_tables(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Database and name of every source table that has a target below ``root``."""
    return sorted(tuple(map(unquote, name.split("@"))) for name in tables.folder_names(spark, root) if "@" in name)


def synced_rows(spark: SparkSession, root: str, database: str, table: str) -> DataFrame:
    """``id`` and ``fields`` of the rows that a source table holds now."""
    changes = tables.read_table(spark, target_path(root, database, table))
    return cl.newest_per_key(changes).where("is_add").select("id", "fields")


def synced_columns(spark: SparkSession, root: str, database: str, table: str) -> DataFrame:
    """The rows of a source table with a text column for every field that any of them has."""
    rows = synced_rows(spark, root, database, table)
    names = sorted(r[0] for r in rows.select(F.explode(F.map_keys("fields"))).distinct().collect())
    return rows.select(*(F.col("fields")[name].alias(name) for name in names))


def database_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Every table of the change log replicated; returns one row for each field of their rows."""
    root = job_dir(spark, "database-sync")
    tables.create_table(spark, f"{root}/quarantine", REJECTS_SCHEMA)
    stream_all_tables(spark, table_path(folder, "user_change_topic"), f"{root}/tables", f"{root}/quarantine", f"{root}/checkpoint")
    found = [
        synced_rows(spark, f"{root}/tables", *name).select(
            F.lit(name[0]).alias("db"), F.lit(name[1]).alias("table_name"), "id", F.explode("fields").alias("field", "value"))
        for name in synced_tables(spark, f"{root}/tables")
    ]
    empty = spark.createDataFrame([], "db STRING, table_name STRING, id BIGINT, field STRING, value STRING")
    return reduce(DataFrame.union, found, empty)
