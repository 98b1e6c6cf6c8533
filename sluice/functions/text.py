"""Payload bytes to text.

A message payload is raw bytes.  Casting ``BINARY`` to ``STRING`` in Spark
keeps the bytes unchanged, so validity is checked afterwards with
``is_valid_utf8``, which rejects stray bytes, overlong forms and surrogates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank_payload(value: Column) -> Column:
    """True for a null or zero-length payload."""
    return value.isNull() | (F.length(value) == 0)


def is_valid_text(value: Column) -> Column:
    """True when the (non-empty) payload bytes are valid UTF-8."""
    return F.call_function("is_valid_utf8", value.cast("string"))


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(text, "^﻿", "")


def strip_line_end(text: Column) -> Column:
    """Drop one trailing LF, CR or CRLF; ``\\z`` anchors at the very end of the text."""
    return F.regexp_replace(text, "(?:\r\n|\r|\n)\\z", "")
