"""Jobs that check what topics and tables hold and put it right."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.compare import copy_differences, repeated
from sluice.operators.decode import accepted
from sluice.operators.fields import field_profile
from sluice.operators.silence import silent_times, slot_ends
from sluice.plans.common import KEYED_READINGS_SCHEMA, REJECTS_SCHEMA, new_tables, table_path
from sluice.plans.sensors import READING_COLUMNS, decode_sensor_csv, readings_of, stream_readings_once
from sluice.sinks import tables
from sluice.sources.topics import read_topic

# Readings whose number of copies in the warehouse was wrong.
DIFFERENCES_SCHEMA = "time_stamp TIMESTAMP_NTZ, value DOUBLE, quality_stamp INT, tag_id INT, expected BIGINT, found BIGINT"
# First and last reading of a tag in a slot of time, in one load.
SLOT_ENDS_SCHEMA = "tag_id INT, slot BIGINT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ"
LONGEST_SILENCE = timedelta(hours=1)


def reconcile_readings(
    spark: SparkSession, messages: DataFrame, table: str, report: str, decoder: Callable[[DataFrame], DataFrame] = decode_sensor_csv
) -> DataFrame:
    """Make a readings table hold every message of a topic once; returns the differences that it had.

    They are first added to the table ``report``.  Then lost readings are added, and the loads that hold surplus
    copies are replaced by ones without them.  Both take effect at once, by one small file, so an interrupted run
    leaves the table as it was, and a second run finds nothing to do.  No stream may write to the table meanwhile.
    """
    wanted = readings_of(accepted(decoder(messages)).dropDuplicates(["msg_id"]))
    stored = tables.read_table(spark, table, with_load=True)
    label = tables.append(copy_differences(wanted, stored, READING_COLUMNS), report)
    wrong = tables.read_table(spark, report, with_load=True).where(F.col(tables.LOAD_COLUMN) == label).drop(tables.LOAD_COLUMN)
    if wrong.isEmpty():
        return wrong
    surplus = wrong.where("found > expected").select(*(F.col(c).alias(f"_{c}") for c in READING_COLUMNS))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in READING_COLUMNS))
    loads = [r[0] for r in stored.join(surplus, same, "left_semi").select(tables.LOAD_COLUMN).distinct().collect()]
    kept = stored.where(F.col(tables.LOAD_COLUMN).isin(loads)).join(surplus, same, "left_anti").select(*READING_COLUMNS)
    # All copies of a surplus reading went with its loads; those that belong there come back.
    lacking = F.when(F.col("found") > F.col("expected"), F.col("expected")).otherwise(F.col("expected") - F.col("found"))
    tables.replace_loads(kept.union(repeated(wrong, lacking).select(*READING_COLUMNS)), table, loads)
    return wrong


def stream_slot_ends(
    spark: SparkSession, topic: str | DataFrame, readings: str, ends: str, quarantine: str, checkpoint: str,
    silence: timedelta = LONGEST_SILENCE, max_files_per_trigger: int | None = 1000,
) -> None:
    """Stream CSV sensor messages into a keyed readings table and keep beside it what ``silent_times`` needs.

    Each batch adds the ends of its new readings.  A late reading so shortens, splits or ends the silence around it
    without anything stored being rewritten.
    """
    def add_ends(rows: DataFrame, label: str) -> None:
        tables.write_load(slot_ends(rows, silence), ends, label)

    stream_readings_once(spark, topic, readings, quarantine, checkpoint, derive=add_ends, max_files_per_trigger=max_files_per_trigger)


# ---------------------------------------------------------------- queries over a folder of tables


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The times in which each sensor was silent for over an hour, kept up to date by the CSV sensor stream."""
    root, paths = new_tables(spark, "sensor-outages", readings=KEYED_READINGS_SCHEMA, ends=SLOT_ENDS_SCHEMA, quarantine=REJECTS_SCHEMA)
    stream_slot_ends(spark, table_path(folder, "sensor_csv_topic"), paths["readings"], paths["ends"], paths["quarantine"], f"{root}/checkpoint")
    return silent_times(tables.read_table(spark, paths["ends"]), LONGEST_SILENCE)


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and types that the messages of the JSON sensor topic and of the user change log carry."""
    sensors, changes = (field_profile(read_topic(spark, table_path(folder, name))) for name in ("sensor_json_topic", "user_change_topic"))
    return sensors.union(changes)
