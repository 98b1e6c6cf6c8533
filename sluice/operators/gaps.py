"""Changes that do not follow from what a log says before them, which shows that it has lost some."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.changelog import ADD_KINDS


def broken_changes(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str], slices: int) -> DataFrame:
    """``key``, ``_seq`` and ``last_seq`` of every change row that contradicts what is known of its key.

    Known is a key's row of ``snapshot``, then the image of its last addition, and nothing after a retraction.  A
    retraction must take back the known image; an addition must not meet one, unless the log only reads the
    row again (``_op`` r).  ``last_seq`` is the position of the key's change before, after which changes were lost.

    The log is cut into ``slices`` ranges of positions, which are linked by one row per key, so no task
    sorts all changes of a busy key.
    """
    bounds = changes.agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi")).first()
    low, width = bounds.lo or 0, ((bounds.hi or 0) - (bounds.lo or 0)) // slices + 1
    rows = changes.withColumn("_adds", F.col("_kind").isin(*ADD_KINDS)).withColumn("_image", F.struct(*columns))
    rows = rows.select(F.col(key).cast(snapshot.schema[key].dataType).alias(key), "_seq", "_step", "_op", "_adds", "_image",
                       F.floor((F.col("_seq") - low) / width).alias("_slice"))
    change = F.struct("_seq", "_adds", "_image")
    within = rows.withColumn("_before", F.lag(change).over(Window.partitionBy(key, "_slice").orderBy("_seq", "_step")))
    last = rows.groupBy(key, "_slice").agg(F.max_by(change, F.struct("_seq", "_step")).alias("_last"))
    last = last.select(key, "_slice", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice")).alias("_earlier"))
    first = snapshot.select(key, F.struct(*columns).alias("_first"))
    linked = within.join(last, [key, "_slice"]).join(first, key, "left").withColumn("_previous", F.coalesce("_before", "_earlier"))
    known = F.when(F.col("_previous").isNull(), F.col("_first")).when(F.col("_previous._adds"), F.col("_previous._image"))
    linked = linked.withColumn("_known", known)
    broken = F.when(F.col("_adds"), F.col("_known").isNotNull() & (F.col("_op") != "r")).otherwise(
        F.col("_known").isNull() | ~F.col("_known").eqNullSafe(F.col("_image")))
    return linked.where(broken).select(key, "_seq", F.col("_previous._seq").alias("last_seq"))
