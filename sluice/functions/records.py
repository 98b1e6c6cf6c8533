"""Table rows as text records, CSV or JSON, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.csv import NULL_MARKER, encode_csv_text
from sluice.functions.render import render_double
from sluice.functions.times import format_local_time


def csv_record(cols: list[tuple[str, str]]) -> Column:
    """One CSV record of the given (column, kind) pairs; kind is text, int, double or time.

    Text is quoted only when needed; numbers in plain decimal, doubles by the
    print rules, times with six fraction digits; null is ``\\N``.
    """
    parts = []
    for name, kind in cols:
        c = F.col(name)
        if kind == "text":
            parts.append(encode_csv_text(c, NULL_MARKER))
            continue
        if kind == "double":
            text = render_double(c)
        elif kind == "time":
            text = format_local_time(c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_MARKER)))
    return F.concat_ws(",", *parts)


def json_record(cols: list[tuple[str, str]]) -> Column:
    """One compact JSON object of the given (column, kind) pairs, null fields written out.

    Times are text with six fraction digits, and NaN is the text ``NaN``.
    """
    fields = [format_local_time(F.col(name)).alias(name) if kind == "time" else F.col(name) for name, kind in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
