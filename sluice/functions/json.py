"""Strict parsing of texts that hold one JSON object.

Spark's JSON reader stops after the first value of a text, so ``{..}{..}`` or
``{..}}`` would pass as an object.  ``parse_object`` therefore puts the text inside
another object, in front of a mark made from the text's own hash.  Only if the text
is exactly one value does the reader reach the mark.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false",
           "allowNonNumericNumbers": "false"}


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_object(text: Column, fields: str) -> Column:
    """A struct with the object's ``fields`` (a DDL list) as ``v``, to be checked by ``single_json_object``."""
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"_end":"'), _mark(text), F.lit('"}'))
    return F.from_json(wrapped, f"v STRUCT<{fields}>, _end STRING, _corrupt STRING", _STRICT)


def single_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` (already trimmed), parsed by ``parse_object``, is exactly one JSON object."""
    complete = parsed["_corrupt"].isNull() & (parsed["_end"] == _mark(text))
    return text.startswith("{") & text.endswith("}") & F.coalesce(complete, F.lit(False))


_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def number_as_written(text: Column, name: str, value: Column) -> Column:
    """The ``value`` of a field as text; a JSON number keeps the digits it has in ``text``.

    Spark's reader returns ``1.50`` as ``1.5``.  The number is looked up behind the field's name, and counts if it
    has the same value.
    """
    key = rf'"{re.escape(name)}"[ \t\r\n]*:[ \t\r\n]*'
    written = F.filter(F.regexp_extract_all(text, F.lit(f"{key}({_NUMBER})"), F.lit(1)),
                       lambda n: n.try_cast("double") == value.try_cast("double"))
    is_number = value.rlike(rf"^{_NUMBER}\z") & ~text.rlike(f'{key}"')
    return F.when(is_number, F.coalesce(F.try_element_at(written, F.lit(1)), value)).otherwise(value)
