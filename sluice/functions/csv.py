"""CSV records as column expressions.

Decoding rules (one record per message):

* fields are split on commas;
* a field wrapped in double quotes may hold commas, line breaks and doubled
  quotes, each pair standing for one quote;
* an unquoted empty field, and a field that is exactly ``\\N`` (quoted or
  not), is null;
* a quoted empty field is the empty string for text and null otherwise;
* text is kept exactly; numbers ignore surrounding spaces.

The record is first validated against a full-record pattern and then split
with ``regexp_extract_all``.  Possessive quantifiers keep the Java regex engine
from backtracking, so long quoted texts cost linear time and no deep
recursion.  A record that does not match (an unclosed quote, a quote inside
an unquoted field, text after a closing quote) has no valid field list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# One field: a quoted field, or an unquoted run without quote, comma or line break.
_QUOTED = '"(?:[^"]++|"")*+"'
_UNQUOTED = '[^",\r\n]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
RECORD_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# Each match starts with its own comma, so no match is ever empty; the record
# is prefixed with one comma before extraction.
_FIELD_WITH_COMMA = f",({_FIELD})"


def csv_tokens(record: Column) -> Column:
    """Raw field tokens of a record (quotes still in place), or null if malformed.

    A record without quotes or line breaks, the common case, is split on its
    commas directly; only the others go through the quote-aware pattern.
    """
    plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    quoted = F.when(
        record.rlike(RECORD_PATTERN),
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_WITH_COMMA), 1),
    )
    return F.when(plain, F.split(record, ",", -1)).otherwise(quoted)


def _is_quoted(token: Column) -> Column:
    return token.startswith('"')


def _unquote(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.replace(inner, F.lit('""'), F.lit('"'))


def csv_field(token: Column, kind: str = "text", null_marker: str = NULL_MARKER) -> Column:
    """Field text of a raw token, with nulls resolved.

    ``kind='text'`` keeps a quoted empty field as the empty string; any other
    kind (a number or time to be parsed later) turns it into null.
    """
    quoted = _is_quoted(token)
    text = F.when(quoted, _unquote(token)).otherwise(token)
    is_null = (~quoted & (token == "")) | (text == F.lit(null_marker))
    if kind != "text":
        is_null = is_null | (text == "")
    return F.when(~is_null, text)


# Characters that force a text field into quotes when it is encoded.
_NEEDS_QUOTES = '[,"\r\n]|^\\p{IsWhite_Space}|\\p{IsWhite_Space}\\z'


def encode_csv_text(text: Column, null_marker: str = NULL_MARKER) -> Column:
    """One text field encoded for a CSV record.

    Written as is unless it is empty, equals the null marker, or holds a comma,
    quote, CR, LF, or leading or trailing white space; then it is wrapped in
    quotes with each quote doubled.  Null becomes the null marker.
    """
    quote = (text == "") | (text == F.lit(null_marker)) | text.rlike(_NEEDS_QUOTES)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit(null_marker)).when(quote, quoted).otherwise(text)
