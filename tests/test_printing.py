"""Print sinks checked against lines rendered from the plain-Python rules."""

from collections import Counter

import pytest

import rules
from sluice.plans import sensors, students, users
from sluice.plans.common import table_path


def _payloads(spark, folder, name):
    return spark.read.parquet(table_path(folder, name)).select("msg_id", "value").collect()


def _line(values, kinds, kind="+I"):
    return kind + "[" + ", ".join(rules.render(v, k) for v, k in zip(values, kinds)) + "]"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_json_print_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for m in _payloads(spark, folder, "sensor_json_topic"):
        try:
            tag, qual, ts, val = rules.sensor_json_decode(m.value)
        except rules.Reject:
            continue
        want[(m.msg_id, _line([tag, qual, ts, val], ["int", "int", "text", "double"]))] += 1
    got = Counter(tuple(r) for r in sensors.sensor_json_to_print(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_student_print_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for m in _payloads(spark, folder, "student_topic"):
        try:
            row = rules.csv_decode(m.value, rules.STUDENT_KINDS, drop_bom=True)
        except rules.Reject:
            continue
        want[(m.msg_id, _line(row, ["text", "int", "text"]))] += 1
    got = Counter(tuple(r) for r in students.student_csv_to_print(spark, folder).collect())
    assert got == want


def test_retraction_lines(spark, sf):
    payloads = [r.value for r in spark.read.parquet(table_path(sf, "user_change_topic")).select("value").collect()]
    rows = rules.change_rows([bytes(p) if p is not None else None for p in payloads])
    want = [(r[4], r[5], f"({'true' if r[3] in ('+I', '+U') else 'false'},"
                         f"{_line(r[:3], ['int', 'text', 'int'], kind=r[3])})") for r in rows]
    got = [tuple(r) for r in users.cdc_full_retract_print(spark, sf).collect()]
    assert got == want


def test_json_readings_match_rules(spark, sf):
    want = Counter()
    for m in _payloads(spark, sf, "sensor_json_topic"):
        try:
            tag, qual, ts, val = rules.sensor_json_decode(m.value)
        except rules.Reject:
            continue
        parsed = rules.parse_time(ts) if ts is not None else None
        if ts is not None and parsed is None:
            continue
        want[(parsed, "NaN" if val != val else val, qual, tag)] += 1
    got = Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                  for r in sensors.sensor_json_to_warehouse(spark, sf).collect())
    assert got == want
