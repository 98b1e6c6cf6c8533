"""Randomly built CSV and time texts decoded by Spark and by the plain-Python rules.

All records are made up for the test, from an alphabet biased toward the
characters the rules treat specially.
"""

import math
import random

import rules
from sluice.operators.decode import Field, decode_csv
from sluice.plans.sensors import decode_sensor_csv

PIECES = ['"', '""', ",", "\r", "\n", "\r\n", "\\N", " ", "\t", "-", "+", ".", "e", "NaN", "0", "7", "19",
          "2147483648", "a", "é", "女", "　", "x"]
TIMES = ["2026-03-02 10:11:12", "2026-03-02T10:11:12.5", "2026-02-30 00:00:00", "2026-03-02 24:00:00",
         "2026-03-02 10:11:12.1234567", "03/02/2026 10:11:12", "2026-03-02 10:11:12+08:00", " 2026-03-02 10:11:12"]


def _record(rng: random.Random) -> str:
    fields = []
    for _ in range(rng.choice([2, 3, 3, 3, 4])):
        if rng.random() < 0.3:
            inner = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4)))
            fields.append('"' + inner.replace('"', '""') + '"' if rng.random() < 0.8 else '"' + inner)
        else:
            fields.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 3))))
    return ",".join(fields) + rng.choice(["", "", "\n", "\r\n", "\r"])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_random_student_records(spark):
    rng = random.Random(20260302)
    records = [_record(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, bytearray(r.encode("utf-8"))) for i, r in enumerate(records)],
                               "msg_id BIGINT, value BINARY")
    fields = (Field("name", "text"), Field("age", "int"), Field("sex", "text"))
    got = {r.msg_id: r for r in decode_csv(df, fields, drop_bom=True).collect()}
    for i, text in enumerate(records):
        r = got[i]
        try:
            want = rules.csv_decode(text.encode("utf-8"), rules.STUDENT_KINDS, drop_bom=True)
        except rules.Reject as rej:
            assert r.reject_reason == rej.reason, repr(text)
            continue
        assert r.reject_reason is None, repr(text)
        assert all(_same(a, b) for a, b in zip((r.name, r.age, r.sex), want)), repr(text)


def test_random_sensor_records(spark):
    rng = random.Random(7)
    records = []
    for _ in range(3000):
        value = rng.choice(["1.5", " -2 ", "NaN", "nan", "1e3", ".5", "5.", "-.5", "+1", "1,5", "", "\\N", '"3"'])
        quality = rng.choice(["192", " 0 ", "1001.0", "2147483647", "2147483648", "-1", "", "x"])
        tag = rng.choice(["1001", "20000", "+7", "0x10", "", '""'])
        records.append(",".join([_record(rng).split(",")[0], rng.choice(TIMES + ["", "\\N"]), value, quality, tag]))
    df = spark.createDataFrame([(i, bytearray(r.encode("utf-8"))) for i, r in enumerate(records)],
                               "msg_id BIGINT, value BINARY")
    got = {r.msg_id: r for r in decode_sensor_csv(df).collect()}
    for i, text in enumerate(records):
        r = got[i]
        try:
            want = rules.csv_decode(text.encode("utf-8"), rules.SENSOR_KINDS)
        except rules.Reject as rej:
            assert r.reject_reason == rej.reason, repr(text)
            continue
        assert r.reject_reason is None, repr(text)
        have = (r.table_name, r.time_stamp, r.value, r.quality_stamp, r.tag_id)
        assert all(_same(a, b) for a, b in zip(have, want)), repr(text)


JSON_VALUES = [1, -7, 2147483648, 1.5, 12, "7", " 8 ", "1.5", "n/a", "NaN", None, True, [1, 2], {"a": 1},
               "2026-03-02 10:11:12", 1772409603986, "", "9.0"]


def _json_record(rng: random.Random) -> str:
    import json

    obj = {}
    for name in rng.sample(["TagId", "QualityStamp", "TimeStamp", "Value", "tagid", "Extra"], rng.randint(0, 5)):
        obj[name] = rng.choice(JSON_VALUES)
    text = json.dumps(obj, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 2]))
    roll = rng.random()
    if roll < 0.05:
        return text[: max(1, len(text) // 2)]
    if roll < 0.08:
        return text + text
    if roll < 0.1:
        return "[" + text + "]"
    return rng.choice(["", " ", "\n"]) + text + rng.choice(["", " ", "\n"])


def test_random_json_records(spark):
    from sluice.plans.sensors import decode_sensor_json

    rng = random.Random(11)
    records = [_json_record(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, bytearray(r.encode("utf-8"))) for i, r in enumerate(records)],
                               "msg_id BIGINT, value BINARY")
    got = {r.msg_id: r for r in decode_sensor_json(df).collect()}
    for i, text in enumerate(records):
        r = got[i]
        try:
            want = rules.sensor_json_decode(text.encode("utf-8"))
        except rules.Reject as rej:
            assert r.reject_reason == rej.reason, repr(text)
            continue
        assert r.reject_reason is None, repr(text)
        have = (r.TagId, r.QualityStamp, r.TimeStamp, r.Value)
        assert all(_same(a, b) for a, b in zip(have, want)), (repr(text), have, want)


def _envelope_record(rng: random.Random, seq: int) -> str:
    import json

    def image():
        roll = rng.random()
        if roll < 0.15:
            return None
        if roll < 0.2:
            return rng.choice(["x", 5, [1]])
        img = {"id": rng.choice([1, 2, 3, "4", 2147483648, None]), "name": rng.choice(["a", " b", "女", None, 7]),
               "age": rng.choice([19, None, "20", 1.5])}
        for k in rng.sample(list(img), rng.randint(0, 1)):
            del img[k]
        return img

    env = {"op": rng.choice(["r", "c", "u", "d", "x", None]), "before": image(), "after": image(),
           "source": {"db": rng.choice(["crm", "crm", "CRM", "crm_archive"]), "table": rng.choice(["user", "user",
                                                                                                 "user_login"])},
           "seq": rng.choice([seq, seq, seq, str(seq), seq + 0.5])}
    text = json.dumps(env, ensure_ascii=False)
    if rng.random() < 0.05:
        text = text[: len(text) // 2]
    return text


def test_random_envelopes(spark):
    from sluice.operators import changelog as cl

    rng = random.Random(3)
    records = [_envelope_record(rng, i) for i in range(3000)]
    df = spark.createDataFrame([(i, bytearray(r.encode("utf-8"))) for i, r in enumerate(records)],
                               "msg_id BIGINT, value BINARY")
    env = cl.parse_envelopes(df)
    got_rejects = {r.msg_id: r.reason for r in cl.change_rejects(env, "crm", "user").collect()}
    want_rejects = {}
    for i, text in enumerate(records):
        try:
            e = rules.envelope(text.encode("utf-8"))
        except rules.Reject:
            want_rejects[i] = "malformed"
            continue
        if e["db"] == "crm" and e["table"] == "user":
            if e["op"] in ("u", "d") and e["before"] is None:
                want_rejects[i] = "no_before"
            elif e["op"] in ("r", "c", "u") and e["after"] is None:
                want_rejects[i] = "no_after"
            elif rules.image_misfits(e):
                want_rejects[i] = "bad_image"
    assert got_rejects == want_rejects
    got_rows = [tuple(r) for r in cl.change_rows(env, "crm", "user", ordered=True)
                .select("id", "name", "age", "_kind", "_seq", "_step").collect()]
    assert got_rows == rules.change_rows([t.encode("utf-8") for t in records])


def test_random_times(spark):
    from pyspark.sql import functions as F

    from sluice.functions.times import parse_local_time

    rng = random.Random(5)
    texts = []
    for _ in range(5000):
        # Year 0000 is valid ISO 8601 and Spark reads it, but Python's datetime cannot hold it.
        year = rng.choice(["2024", "2026", "1900", "2000", "0001", "9999", "20x6"])
        month = rng.choice(["01", "02", "12", "13", "00", "1"])
        day = rng.choice(["01", "28", "29", "30", "31", "32"])
        hms = rng.choice(["00:00:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60", "7:00:00"])
        frac = rng.choice(["", ".1", ".123456", ".1234567", ".", ".12a"])
        sep = rng.choice([" ", "T", "  ", "t"])
        tail = rng.choice(["", "", "", "Z", "+08:00", " "])
        texts.append(f"{year}-{month}-{day}{sep}{hms}{frac}{tail}")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: r.ts for r in df.select("i", parse_local_time(F.col("t")).alias("ts")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == rules.parse_time(text), repr(text)
