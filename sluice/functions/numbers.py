"""Strict number parsing from text.

Spark's casts are lenient in places a loader must not be (``'1001.0'`` cast to
``INT`` truncates outside ANSI mode, ``' 1 '`` may or may not be accepted
depending on settings).  These helpers first check the text against an
explicit pattern and only then use ``try_cast``, so the outcome does not depend
on ``spark.sql.ansi.enabled`` and a value never wraps or rounds into range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Characters ignored around numbers: space and tab.
_PAD = " \t"


def trim_pad(text: Column) -> Column:
    return F.trim(text, F.lit(_PAD))


def parse_int(text: Column, dtype: str = "int", trim: bool = True) -> Column:
    """Integer of ``dtype`` from text, null when the text is not an integer in range."""
    t = trim_pad(text) if trim else text
    # Removing the digits must leave nothing, or one leading sign.
    rest = F.translate(t, "0123456789", "")
    digits = F.length(t) > F.length(rest)
    sign_only = (rest == "") | (((rest == "-") | (rest == "+")) & (F.substring(t, 1, 1) == rest))
    return F.when(digits & sign_only, _try_cast(t, dtype))


def parse_double(text: Column, allow_nan: bool = False, trim: bool = True) -> Column:
    """Double from decimal text (and ``NaN`` when allowed), else null; numbers beyond DOUBLE are none."""
    t = trim_pad(text) if trim else text
    # Plain decimals (digits, at most a point and a leading sign) skip the pattern.
    rest = F.translate(t, "0123456789", "")
    plain = (F.length(t) > F.length(rest)) & (
        rest.isin("", ".") | (rest.isin("-", "+", "-.", "+.") & (F.substring(t, 1, 1) == F.substring(rest, 1, 1)))
    )
    ok = plain | t.rlike(DECIMAL_PATTERN)
    if allow_nan:
        ok = ok | (t == F.lit("NaN"))
    number = _try_cast(t, "double")
    return F.when(ok & (F.abs(number) != F.lit(float("inf"))), number)


def _try_cast(text: Column, dtype: str) -> Column:
    return text.try_cast(dtype)
