"""The history of a keyed table: every version of every row with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.changelog import ADD_KINDS


def row_versions(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str], slices: int) -> DataFrame:
    """Versions of the rows of ``snapshot`` under the change rows that follow it.

    A snapshot row and each addition start a version, which the next change row of the
    key ends.  ``from_seq`` and ``from_ms`` are null for snapshot rows, ``to_seq`` and
    ``to_ms`` for versions that are still valid.  ``changes`` carries ``_ms``, the time of
    the change.

    A busy key may own much of the log, so no task sorts all changes of a key.  The log is cut
    into ``slices`` ranges of positions; versions are linked within each range, and one summary
    row per key and range links the ranges.
    """
    bounds = changes.agg(F.min("_seq").alias("lo"), F.max("_seq").alias("hi")).first()
    low, width = bounds.lo or 0, ((bounds.hi or 0) - (bounds.lo or 0)) // slices + 1
    first = snapshot.select(key, *columns, F.lit(True).alias("_starts"), F.lit(None).cast("bigint").alias("_seq"),
                            F.lit(0).alias("_step"), F.lit(None).cast("bigint").alias("_ms"))
    later = changes.select(F.col(key).cast(snapshot.schema[key].dataType).alias(key), *columns,
                           F.col("_kind").isin(*ADD_KINDS).alias("_starts"), "_seq", "_step", "_ms")
    slice_number = F.when(F.col("_seq").isNull(), -1).otherwise(F.floor((F.col("_seq") - low) / width))
    rows = first.unionByName(later).withColumn("_slice", slice_number.cast("int"))

    position = F.struct("_seq", "_ms")
    inside = Window.partitionBy(key, "_slice").orderBy("_seq", "_step")
    linked = rows.select(
        "*",
        F.lead(position).over(inside).alias("_next"),
        F.sum(F.col("_starts").cast("int")).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_number"),
    )
    across = Window.partitionBy(key).orderBy("_slice")
    summary = rows.groupBy(key, "_slice").agg(
        F.min_by(position, F.struct("_seq", "_step")).alias("_first"), F.count_if("_starts").alias("_count")
    ).select(
        key, "_slice",
        F.lead("_first").over(across).alias("_next_slice"),
        F.coalesce(F.sum("_count").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    end = F.coalesce("_next", "_next_slice")
    return linked.where("_starts").join(summary, [key, "_slice"]).select(
        key, (F.col("_before") + F.col("_number")).cast("int").alias("version"), *columns,
        F.col("_seq").alias("from_seq"), end["_seq"].alias("to_seq"), F.col("_ms").alias("from_ms"), end["_ms"].alias("to_ms"),
    )
