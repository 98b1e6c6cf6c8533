"""Merging loads, loading through text records, hourly summaries and retried quarantines."""

import math
from collections import Counter, defaultdict

import pytest

from sluice.plans import sensors
from sluice.plans.common import HOUR_PARTS_SCHEMA, KEYED_READINGS_SCHEMA, READINGS_SCHEMA, REJECTS_SCHEMA
from sluice.sinks import tables
from sluice.sources.topics import TOPIC_SCHEMA


def _multiset(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _numbers(spark, path):
    return sorted(r.k for r in tables.read_table(spark, path).collect())


def _add(spark, path, label, *numbers):
    tables.write_load(spark.createDataFrame([(n,) for n in numbers], "k INT").coalesce(1), path, label)


def test_compaction_keeps_rows_and_later_loads(spark, scratch):
    path = f"{scratch}/t"
    tables.create_table(spark, path, "k INT")
    for i in range(4):
        _add(spark, path, f"batch-{i}", i, i)
    merged = tables.compact(spark, path)
    assert tables.current_loads(spark, path) == [merged]
    assert len(tables.read_table(spark, path).inputFiles()) == 1
    assert len(tables.replaced_loads(spark, path)) == 4
    _add(spark, path, "batch-3", 3, 3)  # a batch that runs again after its load was merged
    _add(spark, path, "batch-4", 4)
    assert _numbers(spark, path) == [0, 0, 1, 1, 2, 2, 3, 3, 4]
    assert tables.compact(spark, path, sort_by=["k"]) is not None
    assert tables.compact(spark, path) is None
    assert _numbers(spark, path) == [0, 0, 1, 1, 2, 2, 3, 3, 4]


def test_interrupted_or_competing_merges_change_nothing(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    tables.create_table(spark, path, "k INT")
    _add(spark, path, "a", 1)
    _add(spark, path, "b", 2)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_commit_file", stop)
        with pytest.raises(RuntimeError):
            tables.compact(spark, path)
    assert _numbers(spark, path) == [1, 2]
    commit = tables._commit_file

    def late(spark_, target, text):
        monkeypatch.setattr(tables, "_commit_file", commit)
        tables.compact(spark, path)
        commit(spark_, target, text)

    monkeypatch.setattr(tables, "_commit_file", late)
    with pytest.raises(Exception, match="already exists|FileAlreadyExists"):
        tables.compact(spark, path)
    assert _numbers(spark, path) == [1, 2]


def test_records_of_both_formats_load_the_same_rows(spark, sf, scratch):
    want = _multiset(sensors.sensor_csv_to_warehouse(spark, sf))
    assert _multiset(sensors.json_stream_to_warehouse(spark, sf)) == want
    paths = sensors._stream_job(spark, sf, "csv-records", "sensor_csv_topic", sensors.decode_sensor_csv, "csv",
                                record_format="csv")
    assert _multiset(tables.read_table(spark, paths["readings"])) == want
    with pytest.raises(ValueError, match="unknown record format"):
        sensors.stream_readings(spark, scratch, scratch, scratch, scratch, record_format="xml")


@pytest.mark.parametrize("record_format", ["csv", "json", None])
def test_numbers_beyond_double_are_rejected(spark, scratch, record_format):
    for name, schema in (("readings", READINGS_SCHEMA), ("quarantine", REJECTS_SCHEMA)):
        tables.create_table(spark, f"{scratch}/{name}", schema)
    _messages(spark, f"{scratch}/topic", *((i, f"t,2026-03-02 05:10:00,{value},192,7") for i, value in enumerate(["1e999", "-1e400", "NaN", "1.7e308"])))
    sensors.stream_readings(spark, f"{scratch}/topic", f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/ck", record_format=record_format)
    assert {(r.msg_id, r.reason) for r in tables.read_table(spark, f"{scratch}/quarantine").collect()} == {(0, "bad_number"), (1, "bad_number")}
    assert sorted(str(r.value) for r in tables.read_table(spark, f"{scratch}/readings").collect()) == ["1.7e+308", "nan"]


def _messages(spark, path, *messages):
    """Add a message file; the sensor records are made up for the test."""
    rows = [(i, "t", None, None, bytearray(value.encode())) for i, value in messages]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_hourly_summary_counts_every_reading_once(spark, sf):
    hours = defaultdict(list)
    for r in sensors.sensor_csv_exactly_once(spark, sf).collect():
        if r.tag_id is not None and r.time_stamp is not None:
            hours[r.tag_id, r.time_stamp.replace(minute=0, second=0, microsecond=0)].append(r.value)
    got = {(r.tag_id, r.hour): r for r in sensors.sensor_hourly_summary(spark, sf).collect()}
    assert got.keys() == hours.keys()
    for key, values in hours.items():
        valid = [v for v in values if v is not None and not math.isnan(v)]
        r = got[key]
        assert (r.readings, r.valid) == (len(values), len(valid))
        assert (r.min_value, r.max_value) == ((min(valid), max(valid)) if valid else (None, None))
        assert r.avg_value == pytest.approx(sum(valid) / len(valid)) if valid else r.avg_value is None


def test_late_and_repeated_readings_update_their_hour(spark, scratch):
    names = {"readings": KEYED_READINGS_SCHEMA, "parts": HOUR_PARTS_SCHEMA, "quarantine": REJECTS_SCHEMA}
    for name, schema in names.items():
        tables.create_table(spark, f"{scratch}/{name}", schema)
    for messages in ([(1, "t,2026-03-02 05:10:00,1.0,192,7")], [(2, "t,2026-03-02 09:00:00,5.0,192,7")],
                     [(1, "t,2026-03-02 05:10:00,1.0,192,7"), (3, "t,2026-03-02 05:59:59,3.0,0,7")]):
        _messages(spark, f"{scratch}/topic", *messages)
        sensors.stream_hour_parts(spark, f"{scratch}/topic", *(f"{scratch}/{n}" for n in names), f"{scratch}/ck")
        tables.compact(spark, f"{scratch}/parts")
    rows = sorted(sensors.hourly_summary(spark, f"{scratch}/parts").collect())
    assert [(r.hour.hour, r.readings, r.avg_value) for r in rows] == [(5, 2, 2.0), (9, 1, 5.0)]


def test_quarantine_replay_moves_what_now_decodes(spark, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, KEYED_READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    _messages(spark, f"{scratch}/topic", (1, "t,03/02/2026 05:10:00,1.0,192,7"), (2, "t,02/30/2026 05:10:00,1.0,192,7"),
              (3, "t,03/02/2026 05:10:00,x,192,7"), (4, "t,2026-03-02 05:10:00,1.0,192,7"), (5, "t,3/2/2026 05:10:00,1,1,7"))
    sensors.stream_readings_once(spark, f"{scratch}/topic", target, quarantine, f"{scratch}/ck")
    before = {r.msg_id: r for r in tables.read_table(spark, quarantine).collect()}
    for _ in range(2):
        sensors.replay_quarantine(spark, quarantine, target, "MM/dd/yyyy HH:mm:ss")
        assert sorted(r.msg_id for r in tables.read_table(spark, target).collect()) == [1, 4]
        left = {r.msg_id: r for r in tables.read_table(spark, quarantine).collect()}
        assert left == {i: before[i] for i in (2, 3, 5)}
