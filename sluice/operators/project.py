"""Projections, named-table queries and row limits.

Column and table names may be reserved words (``value``, ``user``) or hold
any character; every name built into SQL text here is back-quoted with
embedded back-quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """``name`` as a Spark SQL identifier: back-quoted, inner back-quotes doubled."""
    return "`" + name.replace("`", "``") + "`"


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pick and order columns by name (``SELECT c1, c2 FROM t``)."""
    return df.select(*[F.col(quote_identifier(c)) for c in columns])


def select_all(df: DataFrame, table: str) -> DataFrame:
    """Register ``df`` as the named table ``table`` and query all its columns with SQL.

    The view lives in the DataFrame's session; within a streaming batch that
    is the batch's own session.
    """
    df.createOrReplaceTempView(quote_identifier(table))
    return df.sparkSession.sql(f"SELECT * FROM {quote_identifier(table)}")


def take_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, for a small ``n``: reads only as many splits as it needs, and only these rows pass the driver."""
    return df.sparkSession.createDataFrame(df.take(n), df.schema)


def limit_rows(df: DataFrame, n: int, order_by: list | None = None) -> DataFrame:
    """At most ``n`` rows.  Unordered, which rows is unspecified; with ``order_by``
    the result is repeatable and planned as a per-partition top-n."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
