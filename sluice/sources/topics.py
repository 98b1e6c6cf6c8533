"""Message topics as DataFrames.

A topic is a table with one message per row:

    msg_id BIGINT, topic STRING, publish_time TIMESTAMP_NTZ, msg_key STRING, value BINARY

Topics are read from Parquet message files: a directory of files, or a single
file.  A stream always starts from the earliest message (every file present
when the query first starts), and its read position lives in the checkpoint,
so a restart resumes after the last committed batch.  Spark's streaming file
source needs a directory, so a single file is streamed as its directory
filtered to that file name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TOPIC_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("publish_time", TimestampNTZType()),
        StructField("msg_key", StringType()),
        StructField("value", BinaryType()),
    ]
)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


#: Session setting: the least number of tasks that decode a topic or a batch of it.  Unset, input is never spread.
MIN_TASKS = "spark.sluice.minTasks"


def spread(df: DataFrame, key: str = "msg_id") -> DataFrame:
    """Spread messages over more tasks if the session asks for it with ``MIN_TASKS``.

    A topic held in a few unsplittable files (one Parquet row group each) is
    read by as many tasks as files, leaving cores idle during the CPU-bound
    decode.  Where topics look like that, the setting makes input with fewer
    splits be hash-partitioned on ``key`` first.  It shuffles whole payloads, so
    leave it unset for topics of many files.
    """
    tasks = int(df.sparkSession.conf.get(MIN_TASKS, "0"))
    if tasks == 0 or df.rdd.getNumPartitions() >= tasks:
        return df
    return df.repartition(tasks, key)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of every message of a topic (file or directory of Parquet files)."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(path))


def stream_topic(
    spark: SparkSession,
    topic: str | DataFrame,
    max_files_per_trigger: int | None = 1000,
    max_bytes_per_trigger: str | None = None,
    max_file_age: str = "100000d",
    archive: str | None = None,
) -> DataFrame:
    """Unbounded read of a topic from its earliest message.

    ``topic`` is the path of its message files, or a stream with the columns of a
    topic, such as one from ``stream_broker``, which is returned as it is.

    ``max_files_per_trigger`` / ``max_bytes_per_trigger`` bound the size of a
    micro-batch, so a job started on a large backlog works through it in
    batches of bounded size instead of one batch holding everything.
    Spark's file source skips files that are older than ``max_file_age``
    relative to the newest one once the first batch has run.  File times say
    little about when a message arrived, so the default is an age that no file
    has; the driver then remembers every file of the topic.  A topic that only
    this stream reads can name a folder as ``archive``: files move there, under their
    own paths, after the batch that follows theirs, so neither the listing nor the
    driver's memory grows with the topic's age.
    """
    if isinstance(topic, DataFrame):
        return topic
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if _is_file(spark, topic):
        directory, name = posixpath.split(topic.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(directory)
    return reader.parquet(topic)


# Bits of a message id taken by the offset inside a broker partition; the
# partition number fills the bits above.
OFFSET_BITS = 40


def from_broker_columns(records: DataFrame) -> DataFrame:
    """Map a broker source's columns to the topic schema.

    Broker sources in Spark (for example the Kafka source) expose ``key``,
    ``value``, ``topic``, ``partition``, ``offset`` and ``timestamp``.  The
    message id combines partition and offset (unique within a topic and
    rising with the offset in each partition); the key is read as UTF-8 text;
    the broker's timestamp becomes a zone-less publish time.
    """
    msg_id = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset").cast("long")
    return records.select(
        msg_id.alias("msg_id"),
        F.col("topic").cast("string").alias("topic"),
        F.col("timestamp").cast("timestamp_ntz").alias("publish_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("binary").alias("value"),
    )


def stream_broker(spark: SparkSession, source_format: str, options: dict[str, str]) -> DataFrame:
    """Unbounded read of a broker topic from its earliest retained message, as a topic.

    ``source_format`` names a Spark streaming source whose connector is on the
    classpath (none ships with a plain Spark build); ``options`` pass through,
    with ``startingOffsets`` defaulting to ``earliest``.
    """
    opts = {"startingOffsets": "earliest", **options}
    return from_broker_columns(spark.readStream.format(source_format).options(**opts).load())
