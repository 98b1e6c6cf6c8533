"""Per-batch writers for ingestion streams.

A stream of messages is decoded batch by batch inside ``foreachBatch``.
Accepted rows go to the target table and rejected messages to a quarantine
table, both as the load ``<stream>-<job id>-<batch id>``: a batch that Spark
runs again after a failure replaces its own earlier output, so a restart neither
loses nor repeats rows.  The job id is stored beside the checkpoint.  A stream
with a new checkpoint counts its batches from 0 again, but under an id of its own,
so it adds to the loads of other streams and never replaces them.

For keyed targets (exactly-once ingestion) rows whose key is already in the
target are skipped.  The lookup reads only the key column, limited to the
batch's key ranges, which Parquet statistics turn into skipped files and row
groups when keys rise with publish order (as message ids do).

The target is written last.  If its load has meanwhile been merged into larger
files, the batch was complete, and running it again does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.decode import accepted, fail_fast as stop_on_reject, rejects
from sluice.sinks import tables
from sluice.sources.topics import OFFSET_BITS, spread


def job_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming job with this checkpoint, made up on its first run."""
    state = checkpoint.rstrip("/") + "-state"
    stored = tables.read_marker(spark, state, "job_id")
    if stored is None:
        stored = uuid.uuid4().hex
        tables.write_marker(spark, state, "job_id", stored)
    return stored


def load_label(spark: SparkSession, stream: str, checkpoint: str, batch_id: int) -> str:
    return f"{stream}-{job_id(spark, checkpoint)}-{batch_id:012d}"


def new_rejects(rejected: DataFrame, quarantine: str, label: str) -> DataFrame:
    """One row for each rejected message that no other load of the quarantine holds."""
    known = existing_keys(quarantine, ["msg_id"], rejected, label)
    return rejected.dropDuplicates(["msg_id"]).join(known, "msg_id", "left_anti")


def key_ranges(rows: DataFrame, key: str, most: int = 64) -> list[tuple[int, int]]:
    """Ranges that hold all keys of a batch: one for each broker partition.

    Message ids carry the partition in their high bits, so one range over all of them would span nearly the
    whole target.  Beyond ``most`` partitions, neighbours share a range.
    """
    partition = F.shiftright(F.col(key).cast("bigint"), OFFSET_BITS)
    found = rows.where(F.col(key).isNotNull()).groupBy(partition.alias("p")).agg(F.min(key), F.max(key)).collect()
    bounds = sorted((r[1], r[2]) for r in found)
    step = -(-len(bounds) // most) or 1
    return [(bounds[i][0], bounds[min(i + step, len(bounds)) - 1][1]) for i in range(0, len(bounds), step)]


def existing_keys(target: str, keys: list[str], batch_rows: DataFrame, exclude_load: str) -> DataFrame:
    """Keys of ``batch_rows`` already stored in ``target`` by other loads.

    The lookup is limited to the batch's ranges of the first key column, a
    filter Parquet can answer from file and row-group statistics, and then
    reduced by a semi-join with the batch's own keys, so only matching keys
    leave the scan; the batch side is the small one, which adaptive execution
    can broadcast on its measured size.  Copies in ``batch_rows`` do no harm.
    Without other loads there are no ranges to find, and Spark drops the empty
    lookup from the plans that use it.
    """
    spark = batch_rows.sparkSession
    first = keys[0]
    others = set(tables.current_loads(spark, target)) - {exclude_load}
    ranges = [F.col(first).between(lo, hi) for lo, hi in key_ranges(batch_rows, first)] if others else []
    stored = tables.read_table(spark, target, with_load=True)
    in_range = stored.where(
        (F.col(tables.LOAD_COLUMN) != F.lit(exclude_load)) & reduce(Column.__or__, ranges, F.lit(False))
    ).select(*keys)
    return in_range.join(batch_rows.select(*keys).distinct(), keys, "left_semi")


def ingest_batch_writer(
    decode: Callable[[DataFrame], DataFrame],
    shape: Callable[[DataFrame], DataFrame],
    target: str,
    stream: str,
    checkpoint: str,
    quarantine: str | None = None,
    bind_by: str = "position",
    unique_key: str | list[str] | None = None,
    fail_fast: bool = False,
    derive: Callable[[DataFrame, str], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that decodes a batch and writes its loads.

    ``checkpoint`` is the stream's own; it names the job's loads.
    ``decode`` adds typed fields and ``reject_reason`` to the raw messages;
    ``shape`` turns accepted rows into the target's columns.  With
    ``unique_key`` the target keeps one row per key: copies inside the batch
    are dropped and keys stored by earlier loads are skipped.  With
    ``fail_fast`` the first rejected message stops the query and nothing of
    that batch is written.  ``derive`` gets the rows that a batch adds and its
    load label, to keep tables that depend on them; it must replace what it wrote
    under the same label before.
    """

    keys = [unique_key] if isinstance(unique_key, str) else list(unique_key or [])

    def write(batch: DataFrame, batch_id: int) -> None:
        label = load_label(batch.sparkSession, stream, checkpoint, batch_id)
        if tables.is_replaced(batch.sparkSession, target, label):
            return
        decoded = decode(spread(batch))
        if fail_fast:
            rows = shape(stop_on_reject(decoded))
            tables.write_load(rows, target, label, by=bind_by)
            return
        decoded = decoded.persist()
        cached = [decoded]
        try:
            if quarantine is not None:
                tables.write_load(new_rejects(rejects(decoded), quarantine, label), quarantine, label)
            rows = shape(accepted(decoded))
            if keys:
                # Read for its key ranges, for the lookup and for the write.
                distinct = rows.dropDuplicates(keys).persist()
                cached.append(distinct)
                rows = distinct.join(existing_keys(target, keys, distinct, label), keys, "left_anti")
            if derive is not None:
                derive(rows, label)
            tables.write_load(rows, target, label, by=bind_by, sort_by=keys or None)
        finally:
            for frame in cached:
                frame.unpersist()

    return write
