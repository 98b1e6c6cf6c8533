import os
import time
from collections import Counter
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.decode import accepted
from sluice.plans import sensors, users
from sluice.plans.common import KEYED_READINGS_SCHEMA, READINGS_SCHEMA, REJECTS_SCHEMA, table_path
from sluice.sinks import tables
from sluice.sources.topics import TOPIC_SCHEMA, from_broker_columns, stream_topic
from sluice.streaming.ingest import ingest_batch_writer, new_rejects
from sluice.streaming.runner import run_available


def _split_topic(spark, folder, name, target_dir, parts, order_by="msg_id", descending=False):
    """Write a topic table as ``parts`` message files, one slice of ``order_by`` each."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, name))
    order = F.col(order_by).desc() if descending else F.col(order_by)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{target_dir}/part-{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _link(spark, files, topic_dir):
    """Make a topic directory holding the given message files (copied)."""
    for f in files:
        spark.read.parquet(f).coalesce(1).write.mode("append").parquet(topic_dir)


def _multiset(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_flagship_restart_adds_only_new_messages(spark, sf, scratch):
    parts = _split_topic(spark, sf, "sensor_csv_topic", f"{scratch}/parts", 3)
    topic = f"{scratch}/topic"
    for path in (f"{scratch}/readings", f"{scratch}/quarantine"):
        tables.create_table(spark, path, READINGS_SCHEMA if path.endswith("readings") else REJECTS_SCHEMA)
    _link(spark, parts[:2], topic)
    sensors.stream_readings(spark, topic, f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/ck",
                            max_files_per_trigger=1)
    first = tables.read_table(spark, f"{scratch}/readings").count()
    _link(spark, parts[2:], topic)
    sensors.stream_readings(spark, topic, f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/ck",
                            max_files_per_trigger=1)
    got = tables.read_table(spark, f"{scratch}/readings")
    want = sensors.sensor_csv_decode(spark, sf).select(*sensors.READING_COLUMNS)
    assert 0 < first < got.count()
    assert _multiset(got) == _multiset(want)


def test_replayed_batch_writes_once(spark, sf, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    write = ingest_batch_writer(sensors.decode_sensor_csv, sensors.readings_of, target, "csv", f"{scratch}/ck",
                                quarantine=quarantine)
    batch = spark.read.parquet(table_path(sf, "sensor_csv_topic"))
    write(batch, 0)
    write(batch, 0)
    assert tables.read_table(spark, target).count() == sensors.sensor_csv_decode(spark, sf).count()


def test_exactly_once_survives_rerun_from_new_checkpoint(spark, sf, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, KEYED_READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    topic = table_path(sf, "sensor_csv_topic")
    sensors.stream_readings_once(spark, topic, target, quarantine, f"{scratch}/ck1")
    sensors.stream_readings_once(spark, topic, target, quarantine, f"{scratch}/ck2")
    got = tables.read_table(spark, target)
    want = sensors.sensor_csv_decode(spark, sf).dropDuplicates(["msg_id"]).select("msg_id", *sensors.READING_COLUMNS)
    assert got.count() == got.select("msg_id").distinct().count()
    assert _multiset(got) == _multiset(want)


def test_stream_equals_backfill(spark, sf):
    streamed = sensors.sensor_csv_to_warehouse(spark, sf)
    batch = sensors.sensor_csv_backfill(spark, sf)
    assert _multiset(streamed) == _multiset(batch)


def test_current_state_stream_with_changes_in_reverse_order(spark, sf, scratch):
    parts = _split_topic(spark, sf, "user_change_topic", f"{scratch}/parts", 4, order_by="msg_id", descending=True)
    topic = f"{scratch}/topic"
    target = f"{scratch}/users"
    tables.create_table(spark, target, users.STATE_SCHEMA)
    for p in parts:
        _link(spark, [p], topic)
        users.stream_current_state(spark, topic, target, f"{scratch}/ck")
    want = sorted(tuple(r) for r in users.current_state(spark, sf).collect())
    assert sorted(tuple(r) for r in users.live_users(spark, target).collect()) == want
    # Reading everything again from a new checkpoint changes nothing, and neither does dropping old changes.
    users.stream_current_state(spark, topic, target, f"{scratch}/ck-new")
    assert sorted(tuple(r) for r in users.live_users(spark, target).collect()) == want
    users.drop_superseded(spark, target)
    stored = tables.read_table(spark, target)
    assert stored.count() == stored.select("id").distinct().count()
    assert sorted(tuple(r) for r in users.live_users(spark, target).collect()) == want


def test_retract_print_keeps_its_start_across_restarts(spark, sf, scratch):
    parts = _split_topic(spark, sf, "user_change_topic", f"{scratch}/parts", 2)
    topic = f"{scratch}/topic"
    lines, quarantine = f"{scratch}/lines", f"{scratch}/quarantine"
    tables.create_table(spark, lines, users.RETRACT_LINES_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    _link(spark, parts[:1], topic)
    start = users.midlog_position(spark, topic)
    users.stream_retractions(spark, topic, lines, quarantine, f"{scratch}/ck", start_seq=start)
    _link(spark, parts[1:], topic)
    users.stream_retractions(spark, topic, lines, quarantine, f"{scratch}/ck", start_seq=10**12)
    got = [tuple(r) for r in tables.read_table(spark, lines).orderBy("_seq", "_step").collect()]
    want = users.cdc_scan(spark, sf).where(F.col("_seq") > start)
    want = [tuple(r) for r in users.render_retraction(want).orderBy("_seq", "_step").collect()]
    assert got == want


def test_fail_fast_stops_on_dirty_topic(spark, sf):
    row = sensors.sensor_csv_fail_fast(spark, sf).first()
    assert row.stopped and "malformed message" in row.error


def test_topics_feed_one_table(spark, sf):
    both = sensors.sensor_topics_to_warehouse(spark, sf)
    counts = {r.source: r["count"] for r in both.groupBy("source").count().collect()}
    assert counts["csv"] == sensors.sensor_csv_decode(spark, sf).count()
    assert counts["json"] == sensors.sensor_json_to_warehouse(spark, sf).count()


def test_json_to_warehouse_rejects_bad_times(spark, sf):
    decoded = sensors.decode_sensor_json_readings(spark.read.parquet(table_path(sf, "sensor_json_topic")))
    times = accepted(sensors.decode_sensor_json(spark.read.parquet(table_path(sf, "sensor_json_topic"))))
    bad_time = times.where(F.col("TimeStamp").isNotNull() & ~F.col("TimeStamp").rlike(
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")).count()
    assert decoded.where(F.col("reject_reason") == "bad_time").count() == bad_time
    assert sensors.sensor_json_to_warehouse(spark, sf).count() == times.count() - bad_time


def test_archived_files_leave_the_topic(spark, scratch):
    topic, archive = f"{scratch}/topic", f"{scratch}/archive"
    seen = []

    def run():
        stream = stream_topic(spark, topic, archive=archive)
        run_available(stream.writeStream.foreachBatch(lambda batch, _: seen.extend(r.msg_id for r in batch.collect())), f"{scratch}/ck")

    for i in range(1, 5):
        _messages(spark, topic, (i, _record(i)))
        run()
    deadline = time.time() + 60
    while len(files := [f for f in os.listdir(topic) if f.endswith(".parquet")]) > 2 and time.time() < deadline:
        time.sleep(0.2)
    assert seen == [1, 2, 3, 4] and len(files) <= 2


def _messages(spark, path, *messages):
    """Add a message file; the sensor records are made up for the test."""
    rows = [(i, "t", None, None, bytearray(value.encode())) for i, value in messages]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _record(tag):
    return f"t,2026-03-02 00:00:00.000000,1.5,192,{tag}"


def test_two_jobs_add_to_one_table(spark, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    _messages(spark, f"{scratch}/a", (1, _record(1)), (2, _record(2)), (3, "bad"))
    _messages(spark, f"{scratch}/b", (7, _record(7)), (8, "worse"))
    for name in ("a", "b"):
        sensors.stream_readings(spark, f"{scratch}/{name}", target, quarantine, f"{scratch}/ck-{name}")
    assert sorted(r.tag_id for r in tables.read_table(spark, target).collect()) == [1, 2, 7]
    assert sorted(r.msg_id for r in tables.read_table(spark, quarantine).collect()) == [3, 8]


def test_partial_replay_leaves_keyed_table_unchanged(spark, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, KEYED_READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    _messages(spark, f"{scratch}/all", *((i, _record(i)) for i in range(1, 7)))
    _messages(spark, f"{scratch}/late", *((i, _record(i)) for i in range(4, 7)))
    for name in ("all", "late"):
        sensors.stream_readings_once(spark, f"{scratch}/{name}", target, quarantine, f"{scratch}/ck-{name}")
    assert sorted(r.msg_id for r in tables.read_table(spark, target).collect()) == [1, 2, 3, 4, 5, 6]


def test_rejected_message_is_kept_once_across_batches(spark, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    for _ in range(2):
        _messages(spark, f"{scratch}/topic", (1, "bad"))
    sensors.stream_readings(spark, f"{scratch}/topic", target, quarantine, f"{scratch}/ck", max_files_per_trigger=1)
    assert [r.msg_id for r in tables.read_table(spark, quarantine).collect()] == [1]


def test_stored_keys_are_looked_up_in_other_loads_only(spark, scratch):
    # Rejected messages with a copy and with null ids; made up for the test.
    schema = "msg_id BIGINT, reason STRING, payload BINARY"
    ids = [1, 1, 2, None, None]
    rejected = spark.createDataFrame([(i, "empty", None) for i in ids], schema)
    path = f"{scratch}/rejects"
    tables.create_table(spark, path, REJECTS_SCHEMA)

    def found(label):
        new = new_rejects(rejected, path, label)
        return "Join" in new._jdf.queryExecution().optimizedPlan().toString(), sorted((r.msg_id or 0) for r in new.collect())

    assert found("a") == (False, [0, 1, 2])
    tables.write_load(new_rejects(rejected, path, "a"), path, "a")
    assert found("a") == (False, [0, 1, 2])  # the batch runs again
    assert found("b") == (True, [0])
    tables.write_load(spark.createDataFrame([(7, "empty", None)], schema), path, "b")
    assert found("a") == (True, [0, 1, 2])


def test_old_file_that_arrives_late_is_read(spark, scratch):
    target, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    tables.create_table(spark, target, READINGS_SCHEMA)
    tables.create_table(spark, quarantine, REJECTS_SCHEMA)
    for tag, age in ((1, 0), (2, 20_000)):
        _messages(spark, f"{scratch}/new{tag}", (tag, _record(tag)))
        Path(f"{scratch}/topic").mkdir(exist_ok=True)
        for file in Path(f"{scratch}/new{tag}").glob("*.parquet"):
            data = Path(f"{scratch}/topic/{tag}.parquet")
            data.write_bytes(file.read_bytes())
            os.utime(data, (time.time() - age * 86400,) * 2)
        sensors.stream_readings(spark, f"{scratch}/topic", target, quarantine, f"{scratch}/ck")
    assert sorted(r.tag_id for r in tables.read_table(spark, target).collect()) == [1, 2]


def test_jobs_take_a_stream_of_broker_messages(spark, scratch):
    # Records with the columns of a broker's source, read from files; made up for the test.
    columns = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    rows = [(None, bytearray(_record(i).encode()), "t", i % 2, i, None) for i in range(6)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/records")
    for name, schema in (("readings", READINGS_SCHEMA), ("quarantine", REJECTS_SCHEMA)):
        tables.create_table(spark, f"{scratch}/{name}", schema)
    messages = from_broker_columns(spark.readStream.schema(columns).parquet(f"{scratch}/records"))
    sensors.stream_readings(spark, messages, f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/ck")
    assert sorted(r.tag_id for r in tables.read_table(spark, f"{scratch}/readings").collect()) == list(range(6))
