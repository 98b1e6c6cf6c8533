"""Zone-less event times carried as text.

Accepted text is exactly ``yyyy-MM-dd``, one space or ``T``, ``HH:mm:ss``, and
optionally a point with 1 to 6 fraction digits (read as microseconds).  The
pattern check runs first because Spark's own cast is lenient: it accepts
single-digit months, drops extra fraction digits and ignores zone suffixes.
``try_cast`` then rejects dates and times that do not exist (30 February,
hour 24, second 60).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted forms with every digit written as 0: date, space or T, time,
# and no fraction or a fraction of 1 to 6 digits.
_SHAPES = [
    f"0000-00-00{sep}00:00:00" + (f".{'0' * n}" if n else "") for sep in (" ", "T") for n in range(0, 7)
]


def parse_local_time(text: Column) -> Column:
    """TIMESTAMP_NTZ from text in the accepted form, else null.

    The form is checked by mapping every digit to 0 and comparing with the
    accepted shapes, which is cheaper than a regular expression per value.
    """
    shape = F.translate(text, "123456789", "000000000")
    return F.when(shape.isin(*_SHAPES), F.translate(text, "T", " ").try_cast("timestamp_ntz"))


def parse_time_as(text: Column, pattern: str) -> Column:
    """TIMESTAMP_NTZ from text of one further form, else null.

    ``pattern`` holds each of yyyy, MM, dd, HH, mm and ss once, with any other
    characters between them, for example ``MM/dd/yyyy HH:mm:ss``.
    """
    def part(letters: str) -> Column:
        return F.substring(text, pattern.index(letters) + 1, len(letters))

    shape = pattern
    for letters in ("yyyy", "MM", "dd", "HH", "mm", "ss"):
        if pattern.count(letters) != 1:
            raise ValueError(f"time pattern {pattern!r} must hold {letters} once")
        shape = shape.replace(letters, "0" * len(letters))
    date = F.concat_ws("-", part("yyyy"), part("MM"), part("dd"))
    time = F.concat_ws(":", part("HH"), part("mm"), part("ss"))
    same = F.translate(text, "123456789", "000000000") == F.lit(shape)
    return F.when(same, F.concat_ws(" ", date, time).try_cast("timestamp_ntz"))


def format_local_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a TIMESTAMP_NTZ (null stays null).

    Built from the plain string cast, which involves no time zone:
    ``date_format`` would pass through the session zone and move local times
    that fall in a daylight-saving gap.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    whole = F.regexp_extract(text, r"^([^.]*)", 1)
    fraction = F.rpad(F.regexp_extract(text, r"\.([0-9]+)$", 1), 6, "0")
    return F.when(ts.isNotNull(), F.concat(whole, F.lit("."), fraction))


def microseconds_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less time to another, negative if ``end`` is earlier."""
    gap = end - start
    units = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    parts = [(F.extract(F.lit(unit), gap).cast("decimal(18,6)") * F.lit(size)).cast("bigint") for unit, size in units.items()]
    return parts[0] + parts[1] + parts[2] + parts[3]
