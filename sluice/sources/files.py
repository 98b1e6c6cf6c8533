"""Headerless UTF-8 CSV files as typed tables with a declared schema.

The reader follows the same field rules as the CSV message decoder: double
quotes wrap fields holding commas, quotes (doubled) or line breaks; an
unquoted empty field and ``\\N`` are null; a quoted empty field is the empty
string; text keeps its spaces.

A file is read in splits, however large it is, although records may span lines
inside quotes.  A line end lies inside quotes exactly if an odd number of quotes
stands before it.  So quotes are counted per split first, and a running parity over
the splits of a file tells how each begins.  In splits without a line of odd quotes
every line is a record, and they are read as they are.  Only splits that do hold
quoted line breaks are shuffled, each as one group, to put their records together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SPLIT = ["_file", "_block"]


def csv_options(null_marker: str = "\\N") -> dict[str, str]:
    return {
        "header": "false",
        "encoding": "UTF-8",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their split and, within it, their order (``_at``) and count of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), "value", quotes.alias("_quotes"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every CSV record as ``value``, without its line end; empty lines are none."""
    lines = _lines(spark, path)
    splits = lines.groupBy(*_SPLIT).agg(F.sum("_quotes").alias("_sum"), F.max(F.col("_quotes") % 2).alias("_odd"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) % 2
    # A record that is open at the start of a split began in the last split that had a line of odd quotes.
    origin = F.coalesce(F.last(F.when(F.col("_odd") == 1, F.col("_block")), ignorenulls=True).over(earlier), F.lit(0))
    splits = splits.select(*_SPLIT, "_odd", (2 * origin + opened).alias("_state")).where("_odd = 1 OR _state % 2 = 1")
    # Three numbers for a split of many megabytes: small enough to send to every task.
    lines = lines.join(F.broadcast(splits.drop("_odd")), _SPLIT, "left")

    order = Window.partitionBy(*_SPLIT).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    open_after = (F.col("_state") + F.sum("_quotes").over(order)) % 2
    broken = lines.where("_state IS NOT NULL").withColumn("_first", (open_after + F.col("_quotes")) % 2 == 0)
    broken = broken.withColumn("_record", F.count_if("_first").over(order))
    # What is open at the end of a split has no number, so that it meets its other parts.
    rest = Window.partitionBy(*_SPLIT)
    cut = (F.col("_record") == F.max("_record").over(rest)) & ((F.col("_state") + F.sum("_quotes").over(rest)) % 2 == 1)
    entered = F.col("_record") == 0
    key = [F.when(entered, F.shiftright("_state", 1)).otherwise(F.col("_block")).alias("_block"), F.when(~entered & ~cut, F.col("_record")).alias("_record")]
    parts = broken.select("_file", *key, F.struct(F.col("_block").alias("block"), F.col("_at").alias("at"), "value").alias("_part"))
    joined = parts.groupBy("_file", "_block", "_record").agg(F.array_join(F.sort_array(F.collect_list("_part")).getField("value"), "\n").alias("value"))
    records = lines.where("_state IS NULL").select("value").union(joined.select("value"))
    return records.select(F.regexp_replace("value", "\r\\z", "").alias("value")).where("value != ''")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, null_marker: str = "\\N", whole_files: bool = False
) -> DataFrame:
    """Read headerless CSV files with a declared schema; a malformed record fails the job.

    Lines end with LF or CRLF.  Files in which unquoted fields hold quotes must be read with
    ``whole_files``, by one task each.
    """
    options = csv_options(null_marker)
    if whole_files:
        return spark.read.schema(schema).options(**options).csv(path)
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return read_records(spark, path).select(F.from_csv("value", ddl, options).alias("_row")).select("_row.*")
