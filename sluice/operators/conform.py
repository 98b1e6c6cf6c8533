"""Binding rows to declared schemas.

``conform`` gives scanned columns their declared types by name and fails the
job, rather than losing a value, when a value does not fit its type.  The check
uses ``try_cast`` plus an explicit error, so it behaves the same whether or not
the session runs with ANSI casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


class SchemaMismatch(ValueError):
    """Declared columns are missing from the input."""


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Columns of ``schema`` taken from ``df`` by name (case-insensitive), cast to their types.

    A declared column missing from the input fails at once; a value that
    cannot be represented in its declared type (an id beyond INT, a fraction
    in an INT column, text that is not a number) fails when the rows are computed.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise SchemaMismatch(f"declared columns missing from the input: {missing}")
    cols = []
    for f in schema.fields:
        src = F.col(f"`{by_lower[f.name.lower()]}`")
        if df.schema[by_lower[f.name.lower()]].dataType == f.dataType:
            cols.append(src.alias(f.name))
            continue
        cast = src.try_cast(f.dataType)
        given = df.schema[by_lower[f.name.lower()]].dataType
        if isinstance(given, NumericType) and isinstance(f.dataType, NumericType):
            # A number that was rounded, cut or moved to its nearest neighbour does not come back the same.
            cast = F.when(cast.try_cast(given) == src, cast)
        message = F.concat(
            F.lit(f"value of column {f.name} does not fit {f.dataType.simpleString()}: "), src.cast("string")
        )
        cols.append(F.when(src.isNotNull() & cast.isNull(), F.raise_error(message).cast(f.dataType))
                    .otherwise(cast).alias(f.name))
    return df.select(*cols)
