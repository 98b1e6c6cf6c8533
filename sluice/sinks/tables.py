"""Warehouse tables on a file system.

A table is a directory of Parquet files with a declared schema.  Rows are
stored in one sub-directory per load, ``load=<label>``, a Hive-style
partition.  Writing a load replaces that partition only (dynamic partition
overwrite), so writing the same load again, for example a streaming batch
that is re-executed after a failure, leaves the table as if written once.
New labels add rows; nothing is ever updated in place.

A table with a key whose rows change keeps every row's newest change with its
position instead, and readers take the newest of each key.

Loads can be replaced by a merged one, which holds their rows in fewer files
(``compact``) or those that are left of them (``replace_loads``).  A small
numbered marker commits the exchange: before it readers see the old loads, after
it the merged one.  A label that was replaced stays taken, so a streaming batch
that runs again afterwards adds nothing.  Files of replaced loads are not deleted
here; ``replaced_loads`` lists the folders for the storage's own clean-up.

Metadata lives in files whose names start with ``_``, which Spark's readers
skip: ``_table.json`` holds the declared schema and ``_merge_<n>`` marks a committed
exchange of loads.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.conform import conform

LOAD_COLUMN = "load"
_SCHEMA_FILE = "_table.json"
_MERGE_PREFIX = "_merge_"
_MERGED_LOAD = "merged"


class TableError(RuntimeError):
    """A table is missing, exists already, or does not fit the rows written to it."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_small_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def exists(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{_SCHEMA_FILE}")))


def create_table(spark: SparkSession, path: str, schema: StructType | str) -> None:
    """Create an empty table with a declared schema; fails if one exists at ``path``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if exists(spark, path):
        raise TableError(f"table already exists: {path}")
    if LOAD_COLUMN in schema.fieldNames():
        raise TableError(f"column name {LOAD_COLUMN!r} is reserved for load partitions")
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
    _write_small_file(spark, f"{path.rstrip('/')}/{_SCHEMA_FILE}", schema.json())


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Declared schema of an existing table."""
    if not exists(spark, path):
        raise TableError(f"no table at {path}")
    return StructType.fromJson(json.loads(_read_small_file(spark, f"{path.rstrip('/')}/{_SCHEMA_FILE}")))


def _entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a table's folder."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    fs, hpath = _fs(spark, path)
    return _entries(spark, path) if fs.exists(hpath) else []


def _numbers(entries: list[str], prefix: str) -> list[int]:
    return sorted(int(name[len(prefix):]) for name in entries if name.startswith(prefix))


def _merges(spark: SparkSession, path: str, entries: list[str]) -> tuple[int, set[str], set[str]]:
    """Number of the newest committed merge, all replaced labels, all committed merged labels."""
    numbers = _numbers(entries, _MERGE_PREFIX)
    if not numbers:
        return 0, set(), set()
    state = json.loads(_read_small_file(spark, f"{path.rstrip('/')}/{_MERGE_PREFIX}{numbers[-1]:012d}"))
    return numbers[-1], set(state["replaced"]), set(state["merged"])


def _loads(entries: list[str]) -> list[str]:
    prefix = f"{LOAD_COLUMN}="
    return sorted(name[len(prefix):] for name in entries if name.startswith(prefix))


def _current(labels: list[str], replaced: set[str], merged: set[str]) -> list[str]:
    return [n for n in labels if n not in replaced and (n in merged or not n.startswith(f"{_MERGED_LOAD}-"))]


def current_loads(spark: SparkSession, path: str) -> list[str]:
    """Labels of the loads that readers of the table see."""
    entries = _entries(spark, path)
    return _current(_loads(entries), *_merges(spark, path, entries)[1:])


def replaced_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of replaced loads, which may be deleted once no reader that began before the merge is left."""
    entries = _entries(spark, path)
    replaced = _merges(spark, path, entries)[1]
    return [f"{path.rstrip('/')}/{LOAD_COLUMN}={label}" for label in _loads(entries) if label in replaced]


def is_replaced(spark: SparkSession, path: str, label: str) -> bool:
    """Whether a load of an existing table was written and has since been replaced by a merged one."""
    if not exists(spark, path):
        raise TableError(f"no table at {path}")
    return label in _merges(spark, path, _entries(spark, path))[1]


def read_table(spark: SparkSession, path: str, with_load: bool = False) -> DataFrame:
    """Rows of a table with their declared columns and types; only current loads are opened."""
    schema = table_schema(spark, path)
    entries = _entries(spark, path)
    labels = _loads(entries)
    current = _current(labels, *_merges(spark, path, entries)[1:])
    full = StructType(list(schema.fields)).add(LOAD_COLUMN, "string")
    if current == labels:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    else:
        df = _read_loads(spark, path, full, current)
    return df.select(*full.fieldNames() if with_load else schema.fieldNames())


def _read_loads(spark: SparkSession, path: str, schema: StructType, labels: list[str]) -> DataFrame:
    """Rows of some loads only; the folders of others are not even listed."""
    if not labels:
        return spark.createDataFrame([], schema)
    folders = [f"{path.rstrip('/')}/{LOAD_COLUMN}={label}" for label in labels]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def bind(df: DataFrame, schema: StructType, by: str = "name") -> DataFrame:
    """Fit rows to a declared schema.

    ``by='name'`` matches columns by name (extra columns are an error);
    ``by='position'`` renames the i-th column to the i-th declared column and
    requires equal column counts.  Values are converted to the declared types
    by ``conform``, so a value that does not fit fails the write instead of
    being wrapped or nulled, whatever the session's ANSI setting.
    """
    names = schema.fieldNames()
    if by == "position":
        if len(df.columns) != len(names):
            raise TableError(
                f"query has {len(df.columns)} columns but the target declares {len(names)}: {names}"
            )
        df = df.toDF(*names)
    elif by == "name":
        missing = [n for n in names if n not in df.columns]
        extra = [c for c in df.columns if c not in names]
        if missing or extra:
            raise TableError(f"columns do not match the target: missing {missing}, extra {extra}")
    else:
        raise ValueError("by must be 'name' or 'position'")
    return conform(df, schema)


def new_load_label(prefix: str = "load") -> str:
    """A fresh, sortable load label for a write that is not a replay of an earlier one."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:12]}"


def write_load(df: DataFrame, path: str, label: str, by: str = "name", sort_by: list[str] | None = None) -> None:
    """Write rows as the load ``label`` of an existing table, replacing that load if present.

    The table must exist; it is never created or replaced here.  ``sort_by``
    orders rows inside each file, which tightens Parquet min/max statistics
    for later lookups on those columns.  A load that a merged one has replaced
    is in the table already, so writing it again does nothing.
    """
    if label.startswith(f"{_MERGED_LOAD}-"):
        raise TableError(f"load labels that start with {_MERGED_LOAD}- are reserved for merged loads")
    if not is_replaced(df.sparkSession, path, label):
        _write_partition(df, path, label, by, sort_by)


def _write_partition(df: DataFrame, path: str, label: str, by: str = "name", sort_by: list[str] | None = None) -> None:
    spark = df.sparkSession
    schema = table_schema(spark, path)
    rows = bind(df, schema, by).withColumn(LOAD_COLUMN, F.lit(label))
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COLUMN)
        .parquet(path)
    )


def append(df: DataFrame, path: str, by: str = "name", label: str | None = None) -> str:
    """Append rows to an existing table as a new load; returns the load label.

    At-least-once: calling it twice appends the rows twice.  Pass a stable
    ``label`` to make a retried write replace its earlier attempt instead.
    """
    label = label or new_load_label()
    write_load(df, path, label, by=by)
    return label


def replace_loads(rows: DataFrame, path: str, labels: list[str], sort_by: list[str] | None = None) -> str:
    """Put ``rows`` in the place of the loads ``labels``; returns the label of the merged load.

    Loads written meanwhile stay as they are.  An interrupted run leaves the table
    unchanged, since a merged load counts only once its marker is there.  Of two runs
    at the same time, the later one to finish fails and changes nothing.
    """
    spark = rows.sparkSession
    entries = _entries(spark, path)
    number, replaced, merged = _merges(spark, path, entries)
    gone = set(labels) - set(_current(_loads(entries), replaced, merged))
    if gone:
        raise TableError(f"loads are not in the table: {sorted(gone)}")
    label = new_load_label(_MERGED_LOAD)
    _write_partition(rows, path, label, sort_by=sort_by)
    state = {"replaced": sorted(replaced | set(labels)), "merged": sorted(merged - set(labels) | {label})}
    _commit_file(spark, f"{path.rstrip('/')}/{_MERGE_PREFIX}{number + 1:012d}", json.dumps(state))
    return label


def _commit_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file whole or, if there is one already, fail."""
    jvm = spark.sparkContext._jvm
    draft = f"{path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
    _write_small_file(spark, draft, text)
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _fs(spark, path)[0].getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # Without options, a rename never overwrites.
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files.rename(source, target, no_options)


def compact(spark: SparkSession, path: str, file_bytes: int = 256 << 20, sort_by: list[str] | None = None) -> str | None:
    """Merge the loads made of small files into files of about ``file_bytes``; the rows stay the same.

    Loads whose files are at least half that size on average are left alone, so the work
    follows what was added since the last run.  Rows move without a shuffle, unless
    ``sort_by`` asks for files that each hold a range of those columns, as lookups by key
    need.  Returns the merged load's label, or None if fewer files are not possible.
    """
    fs, _ = _fs(spark, path)
    small, files, size = [], 0, 0
    for label in current_loads(spark, path):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{LOAD_COLUMN}={label}")
        content = fs.getContentSummary(folder)
        if content.getLength() < content.getFileCount() * file_bytes // 2:
            small.append(label)
            files += content.getFileCount()
            size += content.getLength()
    wanted = max(1, -(-size // file_bytes))
    if files <= wanted:
        return None
    schema = table_schema(spark, path)
    rows = _read_loads(spark, path, StructType(list(schema.fields)).add(LOAD_COLUMN, "string"), small).select(
        *schema.fieldNames())
    rows = rows.repartitionByRange(wanted, *sort_by) if sort_by else rows.coalesce(wanted)
    return replace_loads(rows, path, small, sort_by=sort_by)


def write_marker(spark: SparkSession, path: str, name: str, text: str) -> None:
    """Store a small named note (such as the last applied log position) beside a table."""
    _write_small_file(spark, f"{path.rstrip('/')}/_{name}", text)


def read_marker(spark: SparkSession, path: str, name: str) -> str | None:
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    target = f"{path.rstrip('/')}/_{name}"
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(target)):
        return None
    return _read_small_file(spark, target)
