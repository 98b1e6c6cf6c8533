import math
from collections import Counter

import pytest

import rules
from sluice.operators.decode import STUDENT_CSV_FIELDS, decode_csv
from sluice.plans import sensors, students
from sluice.plans.common import table_path


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def _messages(spark, folder, name):
    return spark.read.parquet(table_path(folder, name)).select("msg_id", "value").collect()


def _expected_csv(messages, kinds, drop_bom=False):
    good, bad = Counter(), {}
    for m in messages:
        try:
            good[(m.msg_id, *rules.csv_decode(m.value, kinds, drop_bom))] += 1
        except rules.Reject as r:
            bad[m.msg_id] = (r.reason, bytes(m.value) if m.value is not None else None)
    return good, bad


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_sensor_csv_decode_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad = _expected_csv(_messages(spark, folder, "sensor_csv_topic"), rules.SENSOR_KINDS)
    got = _rows(sensors.sensor_csv_decode(spark, folder))
    assert got == Counter({tuple(_norm(v) for v in k): n for k, n in good.items()})
    rejects = {r.msg_id: (r.reason, bytes(r.payload) if r.payload is not None else None)
               for r in sensors.sensor_csv_rejects(spark, folder).collect()}
    assert rejects == bad


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_student_decode_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad = _expected_csv(_messages(spark, folder, "student_topic"), rules.STUDENT_KINDS, drop_bom=True)
    assert _rows(students.student_csv_decode(spark, folder)) == good
    got_bad = {r.msg_id: r.reason for r in students.student_csv_rejects(spark, folder).collect()}
    assert got_bad == {k: v[0] for k, v in bad.items()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_sensor_json_decode_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    good, bad = Counter(), {}
    for m in _messages(spark, folder, "sensor_json_topic"):
        try:
            good[(m.msg_id, *rules.sensor_json_decode(m.value))] += 1
        except rules.Reject as r:
            bad[m.msg_id] = r.reason
    assert _rows(sensors.sensor_json_decode(spark, folder)) == good
    assert {r.msg_id: r.reason for r in sensors.sensor_json_rejects(spark, folder).collect()} == bad


def test_rejects_and_accepted_cover_every_message(spark, sf):
    ids = {r.msg_id for r in spark.read.parquet(table_path(sf, "sensor_csv_topic")).select("msg_id").collect()}
    good = {r.msg_id for r in sensors.sensor_csv_decode(spark, sf).select("msg_id").collect()}
    bad = {r.msg_id for r in sensors.sensor_csv_rejects(spark, sf).select("msg_id").collect()}
    assert not good & bad
    assert good | bad == ids


# Payload cases with their wanted results; made up for the test.
STUDENT_CASES = [
    ("小丽,19,女", ("小丽", 19, "女")),
    ('"a""b",1,c', ('a"b', 1, "c")),
    ('"p,q",1,c', ("p,q", 1, "c")),
    ('"",1,\\N', ("", 1, None)),
    ("a,,", ("a", None, None)),
    ("a, 1 ,b", ("a", 1, "b")),
    ("a,x,b", "bad_number"),
    ("a,1", "field_count"),
    ("a,1,b,c", "field_count"),
    ('"unclosed,1,b', "field_count"),
    ('"x"y,1,b', "field_count"),
    ("﻿a,1,b\r\n", ("a", 1, "b")),
    ('"line\nbreak",2,F', ("line\nbreak", 2, "F")),
    ("a,1.5,b", "bad_number"),
    ("a,-1,b", ("a", -1, "b")),
    ("a,99999999999,b", "bad_number"),
    ('"\\N",1,b', (None, 1, "b")),
]


def test_student_payload_cases(spark):
    rows = [(i, bytearray(c.encode("utf-8"))) for i, (c, _) in enumerate(STUDENT_CASES)]
    df = spark.createDataFrame(rows, "msg_id BIGINT, value BINARY")
    got = {r.msg_id: r for r in decode_csv(df, STUDENT_CSV_FIELDS, drop_bom=True).collect()}
    for i, (_, want) in enumerate(STUDENT_CASES):
        r = got[i]
        if isinstance(want, str):
            assert r.reject_reason == want, STUDENT_CASES[i]
        else:
            assert r.reject_reason is None, STUDENT_CASES[i]
            assert (r.name, r.age, r.sex) == want


# JSON sensor cases with their wanted results; made up for the test.
JSON_CASES = [
    ('{"TagId":1,"Value":2,"x":1}', (1, None, None, 2.0)),
    ('{"TagId":"7","Value":"1.5"}', (7, None, None, 1.5)),
    ('{"tagid":1}', (None, None, None, None)),
    ("{bad", "malformed"),
    ('[{"TagId":1}]', "malformed"),
    ("42", "malformed"),
    ('{"TagId":1.0}', "bad_number"),
    ('{"Value":"n/a"}', "bad_number"),
    ('{"TimeStamp":1772409603986}', (None, None, "1772409603986", None)),
    ('{\n  "TagId": " 12 ",\n  "QualityStamp": null\n}', (12, None, None, None)),
    ('{"TagId":3000000000}', "bad_number"),
    ('{"Value":12}', (None, None, None, 12.0)),
    ('{"TagId":1}{"TagId":2}', "malformed"),
    ('{"TagId":1},{"TagId":2}', "malformed"),
    ('{"TagId":1} x', "malformed"),
    ('{"TagId":5,"x":[{"a":1},{"b":2}],"y":"}{"}', (5, None, None, None)),
]


def test_json_payload_cases(spark):
    rows = [(i, bytearray(c.encode("utf-8"))) for i, (c, _) in enumerate(JSON_CASES)]
    df = spark.createDataFrame(rows, "msg_id BIGINT, value BINARY")
    got = {r.msg_id: r for r in sensors.decode_sensor_json(df).collect()}
    for i, (_, want) in enumerate(JSON_CASES):
        r = got[i]
        if isinstance(want, str):
            assert r.reject_reason == want, JSON_CASES[i]
        else:
            assert r.reject_reason is None, JSON_CASES[i]
            assert (r.TagId, r.QualityStamp, r.TimeStamp, r.Value) == want


def test_empty_and_invalid_payloads(spark):
    rows = [(1, None), (2, bytearray(b"")), (3, bytearray(b"ab\xff,1,2")), (4, bytearray(b"\xed\xa0\x80,1,c"))]
    df = spark.createDataFrame(rows, "msg_id BIGINT, value BINARY")
    got = {r.msg_id: r.reject_reason for r in decode_csv(df, STUDENT_CSV_FIELDS).collect()}
    assert got == {1: "empty", 2: "empty", 3: "encoding", 4: "encoding"}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_event_times_match_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for m in _messages(spark, folder, "sensor_json_topic"):
        try:
            obj = rules.json_object(m.value)
        except rules.Reject:
            continue
        text = rules.json_text(obj.get("TimeStamp"))
        ts = rules.parse_time(text) if text is not None else None
        want[m.msg_id] = (text, ts, text is None or ts is not None)
    got = {r.msg_id: (r.time_text, r.time_stamp, r.ok) for r in sensors.parse_event_time(spark, folder).collect()}
    assert got == want


def test_only_one_strict_json_object_is_accepted(spark):
    from sluice.operators.decode import SENSOR_JSON_FIELDS, decode_json

    # Nearly valid and valid texts, made up for the test.
    bad = ['{"TagId":1}}', '{"TagId":1}]}', '{"TagId":1} x }', "{'TagId':1}", '{"TagId":1,"x":NaN}', '{"TagId":1}{"TagId":2}']
    good = ['{"TagId":1,"x":"}{"}', '{"TagId":1,"x":{"y":[{}, {}]}}']
    rows = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(bad + good)], "msg_id long, value binary")
    got = {r.msg_id: r.reject_reason for r in decode_json(rows, SENSOR_JSON_FIELDS).collect()}
    assert [got[i] for i in range(len(got))] == ["malformed"] * len(bad) + [None] * len(good)


def test_conform_never_changes_a_number(spark):
    import pytest

    from sluice.operators.conform import conform

    for value, given, declared in (("1.7D", "double", "INT"), ("1.239D", "double", "DECIMAL(10,2)"), ("9007199254740993L", "bigint", "DOUBLE")):
        with pytest.raises(Exception, match="does not fit"):
            conform(spark.sql(f"SELECT {value} AS v"), f"v {declared}").collect()
    fine = conform(spark.sql("SELECT double('NaN') AS a, 2.0D AS b, 1.23D AS c"), "a FLOAT, b INT, c DECIMAL(10,2)").first()
    assert fine.a != fine.a and fine.b == 2 and float(fine.c) == 1.23


def test_json_numbers_in_text_fields_keep_their_digits(spark):
    # Made-up messages whose time is no text.
    values = {"1.50": "1.50", "1e3": "1e3", "-0.10": "-0.10", '"1.50"': "1.50", "true": "true", "1772409600000": "1772409600000", "null": None}
    rows = [(i, bytearray(f'{{"TagId": 1, "TimeStamp" : {v}, "x": {{"TimeStamp": 9.90}}}}'.encode())) for i, v in enumerate(values)]
    decoded = sensors.decode_sensor_json(spark.createDataFrame(rows, "msg_id BIGINT, value BINARY")).orderBy("msg_id").collect()
    assert [r.TimeStamp for r in decoded] == list(values.values())
