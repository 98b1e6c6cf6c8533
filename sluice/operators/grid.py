"""Irregular readings on a regular time grid."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.times import microseconds_between


def on_grid(readings: DataFrame, first: datetime, last: datetime, step: timedelta) -> DataFrame:
    """The latest ``value`` of every ``tag_id`` at each time of a grid, and when it was read (``read_at``).

    A tag's rows begin with the first grid time that has a reading at or before it and run to the last one.
    Of readings at the same time the greatest value counts.  Values are carried on, never interpolated.

    Readings are first reduced to the latest of each tag and step, before any shuffle.  So a fast sensor
    is no heavier than others, and what is carried on is bounded by the length of the grid.
    """
    size, slots = step // timedelta(microseconds=1), (last - first) // step
    start = F.lit(first.isoformat(" ")).cast("timestamp_ntz")
    slot = F.greatest(F.ceil(microseconds_between(start, F.col("time_stamp")) / size), F.lit(0)).cast("int")
    latest = readings.withColumn("slot", slot).where(F.col("slot") <= slots).groupBy("tag_id", "slot").agg(
        F.max(F.struct("time_stamp", "value")).alias("reading"))
    until = F.lead("slot", 1, slots + 1).over(Window.partitionBy("tag_id").orderBy("slot"))
    held = latest.withColumn("until", until).withColumn("slot", F.explode(F.sequence("slot", F.col("until") - 1)))
    after = F.make_dt_interval(secs=(F.col("slot") * F.lit(size / 1e6)).cast("decimal(18,6)"))
    return held.select("tag_id", (start + after).alias("grid_time"), "reading.value", F.col("reading.time_stamp").alias("read_at"))
