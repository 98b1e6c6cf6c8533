"""Loading rows as text records: the chosen format decides how rows are encoded and how they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.records import csv_record, json_record
from sluice.operators.decode import PAYLOAD, Field, decode_csv, decode_json, fail_fast

FORMATS = {"csv": (csv_record, decode_csv), "json": (json_record, decode_json)}

# How the values of a column type are written in a record.
_KINDS = {"string": "text", "int": "int", "bigint": "int", "double": "double", "timestamp_ntz": "time"}


def check_format(name: str) -> None:
    if name not in FORMATS:
        raise ValueError(f"unknown record format {name!r}; use one of {sorted(FORMATS)}")


def encode_records(rows: DataFrame, record_format: str) -> DataFrame:
    """Each row as one text ``record``."""
    check_format(record_format)
    columns = [(f.name, _KINDS[f.dataType.simpleString()]) for f in rows.schema.fields]
    return rows.select(FORMATS[record_format][0](columns).alias("record"))


def load_records(records: DataFrame, schema: StructType | str, record_format: str) -> DataFrame:
    """Rows of a declared schema from text records; a record that does not fit it stops the job."""
    check_format(record_format)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    special = {"double": "double_nan", "bigint": "bigint"}
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    fields = [Field(name, special.get(kind, _KINDS[kind])) for name, kind in kinds.items()]
    payloads = records.select(F.col("record").cast("binary").alias(PAYLOAD))
    decoded = FORMATS[record_format][1](payloads, fields, value_col=PAYLOAD)
    return fail_fast(decoded, PAYLOAD).select(*schema.fieldNames())
