"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal when they are identical without ASCII white space.  Each text is
read once, into an index entry: a 64-bit key, the SHA-256 digest and length of
what it is compared by.  A directory assigns ranges of keys to buckets; it starts
with one bucket and doubles, splitting overfull buckets, until each fits in a
task.  An owner task per bucket chains entries that share a key and tells them
apart by the bytes of their digest and length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import tables

#: Entries of a bucket at least; it grows with the square root of the index, as the directory does.
BUCKET_ENTRIES = 4096
#: Different texts that a task combines before it passes them on.
COMBINED = 100_000

_ENTRY = "key long, digest binary, size long, n_chars long, id long, _row long, copies long"


def _merge(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """One entry for each different text, with the copy that stays and the number of copies.

    The table maps a key to its chain of entries; a chain has more than one where texts share a key.
    """
    table: dict[int, list[list]] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        rows = [[key, *entry] for key, chain in table.items() for entry in chain]
        columns = list(zip(*rows)) if rows else [()] * 7
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "digest", "size", "n_chars", "id", "_row", "copies"])

    def later(n_chars: int, doc_id: int | None, row_id: int | None) -> tuple:
        return (-n_chars, doc_id is None, doc_id or 0, row_id or 0)

    for batch in batches:
        for key, digest, size, n_chars, doc_id, row_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            chain = table.setdefault(key, [])
            for entry in chain:
                if entry[0] == digest and entry[1] == size:
                    entry[5] += copies
                    if later(n_chars, doc_id, row_id) < later(*entry[2:5]):
                        entry[2:5] = n_chars, doc_id, row_id
                    break
            else:
                chain.append([digest, size, n_chars, doc_id, row_id, copies])
                held += 1
        if most and held >= most:
            yield flush()
            table.clear()
            held = 0
    yield flush()


def directory(entries: DataFrame) -> tuple[DataFrame, int, int]:
    """The directory (cell, bucket), its depth in bits and its number of buckets.

    A cell is the leading bits of a key.  The directory starts with as many buckets as even keys would fill
    and doubles as long as a bucket holds too many different keys; only such buckets are split.  Copies of a
    text share a key and take no more room in the table of the bucket's owner, however many there are.
    """
    rows = entries.count()
    most = max(BUCKET_ENTRIES, math.isqrt(rows))
    depth = max(1, math.ceil(math.log2(max(rows, 1) / most)))
    unsettled, buckets = set(range(2**depth)), []
    while True:
        cell = F.shiftrightunsigned("key", 64 - depth).alias("cell")
        counts = entries.groupBy(cell).agg(F.approx_count_distinct("key").alias("keys"))
        overfull = {r[0] for r in counts.where(F.col("keys") > most).collect()} & unsettled
        buckets += [(depth, c) for c in sorted(unsettled - overfull)]
        if not overfull:
            break
        unsettled = {half for c in overfull for half in (2 * c, 2 * c + 1)}
        depth += 1
    cells = [
        (c, number)
        for number, (local, prefix) in enumerate(buckets)
        for c in range(prefix << (depth - local), (prefix + 1) << (depth - local))
    ]
    return entries.sparkSession.createDataFrame(cells, "cell long, bucket int"), depth, len(buckets)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id`` (the copy that stays), ``group_size``, ``kept``, ``text_sha256``.

    The copy with the most characters stays, of equals the one with the smallest ``doc_id``, a null id last.
    A null text counts as empty; texts without any character but white space are equal.  Rows that repeat a
    ``doc_id`` with an equal text are one document: each counts in the size and all share its fate.  If the
    documents have a unique ``_row``, the result has it too and exactly one row of each group stays.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.regexp_replace(text, tables.SPACES, "")
    digest = F.unhex(F.sha2(plain, 256))
    entries = documents.select(F.col("doc_id").cast("long").alias("id"), F.char_length(text).cast("long").alias("n_chars"),
                               F.octet_length(plain).cast("long").alias("size"), digest.alias("digest"), tables.row_of(documents))
    entries = tables.stored(entries.select(F.xxhash64("digest").alias("key"), "digest", "size", "n_chars", "id", tables.ROW,
                                           F.lit(1).cast("long").alias("copies")), "dedup-entries")

    combined = tables.stored(entries.mapInArrow(lambda batches: _merge(batches, COMBINED), _ENTRY), "dedup-index")
    cells, depth, buckets = directory(combined)
    owned = (
        combined.withColumn("cell", F.shiftrightunsigned("key", 64 - depth))
        .join(F.broadcast(cells), "cell")  # at most the square root of the entries
        .repartition(buckets, "bucket").select(*combined.columns)
    )
    groups = owned.mapInArrow(lambda batches: _merge(batches, None), _ENTRY)
    groups = groups.select("key", "digest", "size", F.col("id").alias("keep_id"), F.col(tables.ROW).alias("keep_row"), F.col("copies").alias("group_size"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & F.col(tables.ROW).eqNullSafe(F.col("keep_row"))
    return entries.select("id", tables.ROW, "key", "digest", "size").join(groups, ["key", "digest", "size"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        *({tables.ROW} & set(documents.columns)))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with equal texts and name the one of each group that stays."""
    return duplicate_groups(tables.read(spark, folder, "documents"))
