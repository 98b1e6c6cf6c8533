"""Plain-Python statements of the decoding and change-log rules.

Written independently of the Spark code (a character-by-character CSV parser,
``json.loads`` for JSON) and applied to whole tables collected in the tests,
so the Spark jobs can be compared with a brute-force result.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import Decimal

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")


class Reject(Exception):
    def __init__(self, reason):
        self.reason = reason


def text_of(payload: bytes | None, drop_bom: bool = False) -> str:
    if payload is None or len(payload) == 0:
        raise Reject("empty")
    try:
        s = payload.decode("utf-8")
    except UnicodeDecodeError:
        raise Reject("encoding")
    if drop_bom and s.startswith("﻿"):
        s = s[1:]
    return s


def strip_line_end(s: str) -> str:
    if s.endswith("\r\n"):
        return s[:-2]
    if s.endswith("\n") or s.endswith("\r"):
        return s[:-1]
    return s


def split_csv(s: str):
    """[(text, quoted), ...] or None when the record does not parse."""
    fields, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                c = s[j]
                if c == '"':
                    if j + 1 < n and s[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(c)
                j += 1
            fields.append(("".join(buf), True))
            if j == n:
                return fields
            if s[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and s[j] not in ',"\r\n':
                j += 1
            if j < n and s[j] != ",":
                return None
            fields.append((s[i:j], False))
            if j == n:
                return fields
            i = j + 1


def parse_int(t: str):
    t = t.strip(" \t")
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def parse_double(t: str, allow_nan: bool):
    t = t.strip(" \t")
    if allow_nan and t == "NaN":
        return math.nan
    if not _DEC.fullmatch(t):
        return None
    return float(t)


def parse_time(t: str):
    m = _TIME.fullmatch(t)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None


def csv_decode(payload, kinds, drop_bom=False):
    """Tuple of typed values, or raise Reject(reason)."""
    s = strip_line_end(text_of(payload, drop_bom))
    fields = split_csv(s)
    if fields is None or len(fields) != len(kinds):
        raise Reject("field_count")
    out = []
    for (text, quoted), kind in zip(fields, kinds):
        if (not quoted and text == "") or text == "\\N" or (kind != "text" and text == ""):
            out.append(None)
            continue
        if kind == "text":
            out.append(text)
        elif kind == "time":
            v = parse_time(text)
            if v is None:
                raise Reject("bad_time")
            out.append(v)
        elif kind == "int":
            v = parse_int(text)
            if v is None:
                raise Reject("bad_number")
            out.append(v)
        elif kind == "double_nan":
            v = parse_double(text, True)
            if v is None:
                raise Reject("bad_number")
            out.append(v)
    return tuple(out)


SENSOR_KINDS = ["text", "time", "double_nan", "int", "int"]
STUDENT_KINDS = ["text", "int", "text"]


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _json_int(v):
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return (v, True) if INT_MIN <= v <= INT_MAX else (None, False)
    if isinstance(v, str):
        p = parse_int(v)
        return p, p is not None
    return None, False


def _json_double(v):
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        return float(v), True
    if isinstance(v, str):
        p = parse_double(v, False)
        return p, p is not None
    return None, False


def json_object(payload):
    s = text_of(payload)
    try:
        obj = json.loads(s)
    except ValueError:
        raise Reject("malformed")
    if not isinstance(obj, dict):
        raise Reject("malformed")
    return obj


def sensor_json_decode(payload):
    """(TagId, QualityStamp, TimeStamp, Value) or raise Reject."""
    obj = json_object(payload)
    tag, ok1 = _json_int(obj.get("TagId"))
    if not ok1:
        raise Reject("bad_number")
    qual, ok2 = _json_int(obj.get("QualityStamp"))
    if not ok2:
        raise Reject("bad_number")
    val, ok3 = _json_double(obj.get("Value"))
    if not ok3:
        raise Reject("bad_number")
    return tag, qual, json_text(obj.get("TimeStamp")), val


def envelope(payload):
    """Parsed envelope dict or raise Reject('malformed'); tombstones return None."""
    if payload is None:
        return None
    obj = json_object(payload)
    if obj.get("op") not in ("r", "c", "u", "d"):
        raise Reject("malformed")
    seq = obj.get("seq")
    if isinstance(seq, bool) or not isinstance(seq, int) or not (-(2**63) <= seq < 2**63):
        raise Reject("malformed")
    for side in ("before", "after"):
        if obj.get(side) is not None and not isinstance(obj.get(side), dict):
            raise Reject("malformed")
    src = obj.get("source") if isinstance(obj.get("source"), dict) else {}
    return {
        "op": obj["op"],
        "seq": int(seq),
        "db": src.get("db"),
        "table": src.get("table"),
        "before": obj.get("before"),
        "after": obj.get("after"),
    }


def _image(img):
    def as_int(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return v if INT_MIN <= v <= INT_MAX else None
        if isinstance(v, str) and _INT.fullmatch(v):
            x = int(v)
            return x if INT_MIN <= x <= INT_MAX else None
        return None

    return as_int(img.get("id")), json_text(img.get("name")), as_int(img.get("age"))


def image_misfits(env):
    """Whether an image of the envelope holds an id or age that does not fit INT."""
    images = [img for img in (env["before"], env["after"]) if img is not None]
    return any(img.get(k) is not None and _image(img)[i] is None for img in images for k, i in (("id", 0), ("age", 2)))


def change_rows(messages, db="crm", table="user"):
    """Change rows (id, name, age, kind, seq, step) of whole-table messages (payload list)."""
    seen, rows = set(), []
    for payload in messages:
        try:
            env = envelope(payload)
        except Reject:
            continue
        if env is None or env["db"] != db or env["table"] != table:
            continue
        op, before, after = env["op"], env["before"], env["after"]
        if (op in ("u", "d") and before is None) or (op in ("r", "c", "u") and after is None):
            continue
        if image_misfits(env):
            continue
        if env["seq"] in seen:
            continue
        seen.add(env["seq"])
        if op in ("r", "c"):
            rows.append((*_image(after), "+I", env["seq"], 1))
        elif op == "u":
            rows.append((*_image(before), "-U", env["seq"], 0))
            rows.append((*_image(after), "+U", env["seq"], 1))
        else:
            rows.append((*_image(before), "-D", env["seq"], 0))
    return sorted(rows, key=lambda r: (r[4], r[5]))


def current_state(rows):
    state = {}
    for r in sorted(rows, key=lambda r: (r[4], r[5])):
        if r[3] in ("+I", "+U"):
            state[r[0]] = (r[0], r[1], r[2])
        else:
            state.pop(r[0], None)
    return state


def java_double(d: float) -> str:
    """Shortest round-trip text in Java notation, as the print rules state it."""
    if math.isnan(d):
        return "NaN"
    if d == 0:
        return "-0.0" if math.copysign(1, d) < 0 else "0.0"
    _, digits, exp = Decimal(repr(d)).as_tuple()
    e10 = len(digits) - 1 + exp
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    sign = "-" if d < 0 else ""
    if 1e-3 <= abs(d) < 1e7:
        if e10 >= 0:
            whole, frac = ds[: e10 + 1].ljust(e10 + 1, "0"), ds[e10 + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-e10 - 1) + ds
        return f"{sign}{whole}.{frac}"
    return f"{sign}{ds[0]}.{ds[1:] or '0'}E{e10}"


def render(v, kind):
    if v is None:
        return "null"
    if kind == "double":
        return java_double(v)
    if kind == "time":
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)
