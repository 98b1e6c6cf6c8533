import json
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import rules
from sluice.operators.conform import SchemaMismatch, conform
from sluice.operators.decode import Field, decode_csv
from sluice.plans import students, warehouse
from sluice.plans.common import table_path
from sluice.sinks import tables
from sluice.sinks.tables import TableError


def _nan(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_print_rows_follow_the_rendering_rules(spark, sf):
    rows = spark.read.parquet(table_path(sf, "sensor_readings")).collect()
    want = Counter(
        "+I[" + ", ".join([rules.render(r.time_stamp, "time"), rules.render(r.value, "double"),
                           rules.render(r.quality_stamp, "int"), rules.render(r.tag_id, "int")]) + "]"
        for r in rows
    )
    assert Counter(r.line for r in warehouse.print_rows(spark, sf).collect()) == want


def test_first_rows_match_sql(spark, sf):
    con = duckdb.connect()
    want = con.execute(
        f"SELECT time_stamp, value, quality_stamp, tag_id FROM '{table_path(sf, 'sensor_readings')}' "
        "ORDER BY time_stamp NULLS FIRST, tag_id NULLS FIRST, quality_stamp NULLS FIRST, "
        "isnan(value) NULLS FIRST, value NULLS FIRST LIMIT 100"
    ).fetchall()
    got = [tuple(r) for r in warehouse.sensor_first_rows(spark, sf).collect()]
    assert [tuple(_nan(v) for v in r) for r in got] == [tuple(_nan(v) for v in r) for r in want]


def test_copy_takes_a_sub_multiset(spark, sf):
    got = Counter(tuple(_nan(v) for v in r) for r in warehouse.warehouse_copy(spark, sf).collect())
    src = Counter(tuple(_nan(v) for v in r) for r in warehouse.readings(spark, sf).collect())
    assert sum(got.values()) == 100
    assert all(src[k] >= n for k, n in got.items())


def test_csv_export_decodes_back(spark, sf):
    lines = warehouse.csv_export(spark, sf)
    as_messages = lines.select(F.col("id").alias("msg_id"), F.encode("line", "UTF-8").alias("value"))
    back = decode_csv(as_messages, (Field("id", "bigint"), Field("name", "text"), Field("age", "int")))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    got = {r.msg_id: (r.id, r.name, r.age) for r in back.collect()}
    for r in spark.read.parquet(table_path(sf, "user_info")).collect():
        if r.name != "\\N":
            assert got[r.id] == (r.id, r.name, r.age)


def test_csv_export_quoting(spark):
    # Names chosen to hit each quoting rule; made up for the test.
    rows = [(1, "plain", 3), (2, "", None), (3, 'say "hi"', 4), (4, " lead", 5), (5, "a,b", 6), (6, None, 7),
            (7, "\\N", 8), (8, "two\nlines", 9)]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, age INT")
    rec = warehouse.csv_record([("id", "int"), ("name", "text"), ("age", "int")])
    got = [r[0] for r in df.select(rec).orderBy("id").collect()]
    assert got == ["1,plain,3", '2,"",\\N', '3,"say ""hi""",4', '4," lead",5', '5,"a,b",6', "6,\\N,7",
                   '7,"\\N",8', '8,"two\nlines",9']


def test_json_export_parses_back(spark, sf):
    got = {r.id: r.json for r in warehouse.json_export(spark, sf).collect()}
    for r in spark.read.parquet(table_path(sf, "user_info")).collect():
        doc = got[r.id]
        assert list(json.loads(doc).items()) == [("id", r.id), ("name", r.name), ("age", r.age)]
        assert ": " not in doc.replace(r.name or "", "") and '"age":' in doc


def test_sensor_csv_export_decodes_back(spark, sf):
    lines = warehouse.sensor_csv_export(spark, sf)
    msgs = lines.select(F.lit(0).cast("bigint").alias("msg_id"),
                        F.encode(F.concat(F.lit("t,"), F.col("line")), "UTF-8").alias("value"))
    from sluice.plans.sensors import decode_sensor_csv
    back = decode_sensor_csv(msgs)
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    got = Counter(tuple(_nan(v) for v in r) for r in back.select("time_stamp", "value", "quality_stamp", "tag_id").collect())
    want = Counter(tuple(_nan(v) for v in r) for r in warehouse.readings(spark, sf).collect())
    assert got == want


def test_conform_fails_instead_of_wrapping(spark):
    df = spark.createDataFrame([(1, "a", 2), (2**40, "b", 3)], "id BIGINT, name STRING, age INT")
    with pytest.raises(Exception, match="does not fit"):
        conform(df, "id INT, name STRING, age INT").collect()
    with pytest.raises(SchemaMismatch):
        conform(df, "id INT, nickname STRING")


def test_insert_by_position_checks_arity(spark, sf, scratch):
    path = f"{scratch}/target"
    tables.create_table(spark, path, "student_name STRING, student_age INT, gender STRING")
    rows = students.student_csv_decode(spark, sf)
    with pytest.raises(TableError):
        students.insert_by_position(rows, path)
    assert tables.read_table(spark, path).count() == 0
    students.insert_by_position(rows.select("name", "age", "sex"), path)
    assert tables.read_table(spark, path).columns == ["student_name", "student_age", "gender"]
    assert tables.read_table(spark, path).count() == rows.count()


def test_append_never_creates_a_table(spark, scratch):
    df = spark.createDataFrame([(1,)], "x INT")
    with pytest.raises(TableError):
        tables.append(df, f"{scratch}/missing")


def test_message_dedup_is_idempotent(spark, sf):
    once = warehouse.message_dedup(spark, sf)
    assert once.count() == once.select("msg_id").distinct().count()
    from sluice.operators.dedup import dedup_messages
    assert dedup_messages(once).count() == once.count()
    src = spark.read.parquet(table_path(sf, "sensor_csv_topic"))
    assert once.count() == src.select("msg_id").distinct().count()


def test_topic_scan_returns_every_row(spark, sf):
    got = warehouse.topic_scan(spark, sf)
    src = spark.read.parquet(table_path(sf, "sensor_csv_topic"))
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_csv_file_reader_reads_the_export_rules(spark, scratch):
    from sluice.sources.files import read_csv

    # Student rows with awkward names; made up for the test.
    rows = [("小丽", 19, "女"), ('a"b', 1, "c"), ("p,q", None, None), ("", 3, "F"), (" pad ", 4, "M"),
            ("two\nlines", 5, "男"), (None, 6, "女")]
    df = spark.createDataFrame(rows, "name STRING, age INT, sex STRING")
    rec = warehouse.csv_record([("name", "text"), ("age", "int"), ("sex", "text")])
    df.select(rec.alias("value")).coalesce(1).write.text(f"{scratch}/students")
    back = read_csv(spark, f"{scratch}/students", "name STRING, age INT, sex STRING")
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_table_write_fails_on_values_that_do_not_fit(spark, scratch):
    path = f"{scratch}/narrow"
    tables.create_table(spark, path, "id INT, name STRING")
    df = spark.createDataFrame([(1, "a"), (2**40, "b")], "id BIGINT, name STRING")
    with pytest.raises(Exception, match="does not fit"):
        tables.append(df, path)
