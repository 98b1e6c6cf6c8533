"""Times in which a sensor sent nothing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import microseconds_between

MICROSECOND = timedelta(microseconds=1)


def slot_ends(readings: DataFrame, silence: timedelta) -> DataFrame:
    """The first and last time of each ``tag_id`` in every slot of the length ``silence``.

    Readings of one slot lie closer together than that, so only the ends of slots can border a silence.  Parts
    of several batches are simply put together: ``silent_times`` merges those of one slot.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(microseconds_between(epoch, F.col("time_stamp")) / F.lit(silence // MICROSECOND))
    usable = readings.where("tag_id IS NOT NULL AND time_stamp IS NOT NULL")
    return usable.groupBy("tag_id", slot.alias("slot")).agg(F.min("time_stamp").alias("first_time"), F.max("time_stamp").alias("last_time"))


def silent_times(ends: DataFrame, silence: timedelta) -> DataFrame:
    """``tag_id``, ``from_time`` and ``to_time`` of every silence longer than ``silence``, from the ends of slots.

    A tag whose last reading lies that long before the newest one of all tags is still silent: its ``to_time`` is null.
    A tag has one row per slot here, however many readings it sent.
    """
    newest = ends.agg(F.max("last_time")).scalar()
    merged = ends.groupBy("tag_id", "slot").agg(F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    following = F.lead("first_time").over(Window.partitionBy("tag_id").orderBy("slot"))
    rows = merged.select("tag_id", F.col("last_time").alias("from_time"), following.alias("to_time"), newest.alias("_newest"))
    gap = microseconds_between(F.col("from_time"), F.coalesce("to_time", "_newest"))
    return rows.where(gap > silence // MICROSECOND).drop("_newest")
