"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
#: Bits of the filter that finds rows with a partner before they are shuffled: 8 MB at any size of the input.
FILTER_BITS = 2**26
#: The column that tells rows apart, also those whose ids are null or repeated.
ROW = "_row"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for a job's own tables, below the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isEmpty():
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = current.get()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """The frame written to the shared folder and read back, so that a lost executor repeats none of its work."""
    path = shared_folder(frame.sparkSession, name)
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame) -> DataFrame:
    """The frame with a unique number in ``_row``; the numbers hold once the frame is stored."""
    return frame.withColumn(ROW, F.monotonically_increasing_id())


def with_rows(frame: DataFrame) -> DataFrame:
    """The frame with the ``_row`` that it has, or else stored with a new one."""
    return frame if ROW in frame.columns else stored(numbered(frame), "numbered")


def row_of(frame: DataFrame) -> Column:
    """The ``_row`` of a frame, null if it has none."""
    return (F.col(ROW) if ROW in frame.columns else F.lit(None)).cast("long").alias(ROW)


def _with_bit(rows: DataFrame, column: str, wanted: DataFrame, how: str) -> DataFrame:
    """The rows with ``_bit``: 1 if their 64-bit hash in ``column`` may be among those in ``wanted``.

    A bit stands for many hashes, so some other rows have it too, more of them the more hashes are wanted.  The bits
    are broadcast in bitmaps of 4 KB each.
    """
    def place(name: str) -> Column:
        return F.pmod(F.col(name), F.lit(FILTER_BITS)) + 1

    bit = F.bitmap_bit_position(place(wanted.columns[0]))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(place(wanted.columns[0])).alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    position = F.bitmap_bit_position(place(column)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_part", F.bitmap_bucket_number(place(column))).join(F.broadcast(bitmaps), "_part", how)
    return found.select(*rows.columns, F.getbit(byte, position % 8).alias("_bit"))


def likely_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash in ``column`` may be among those in ``wanted``, found without a shuffle of the rows.

    Some other rows pass too; an exact inner join must follow (Spark would move a semi-join below this filter).
    """
    return _with_bit(rows, column, wanted, "inner").where("_bit = 1").select(*rows.columns)


def marked_likely(rows: DataFrame, column: str, wanted: DataFrame, mark: str) -> DataFrame:
    """The rows with ``mark``: false if their 64-bit hash in ``column`` is certainly not in ``wanted``; nothing is shuffled."""
    return _with_bit(rows, column, wanted, "left").select(*rows.columns, F.coalesce(F.col("_bit") == 1, F.lit(False)).alias(mark))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_text(frame: DataFrame, column: str = "text") -> DataFrame:
    """The frame with a null text made empty."""
    return frame.withColumn(column, F.coalesce(F.col(column), F.lit("")))


def slices(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into row ranges whose texts hold about ``most`` bytes, one row at least."""
    for batch in batches:
        first = held = 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if row > first and held + (size or 0) > most:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size or 0
        if first < batch.num_rows:
            yield batch.slice(first)
