"""Readings on a time grid, delivery reports and lost changes, against plain Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sluice.operators.gaps import broken_changes
from sluice.plans import sensors, users
from sluice.plans.common import table_path

MICROSECOND = timedelta(microseconds=1)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_delivery_report_counts_every_message(spark, request, which):
    folder = request.getfixturevalue(which)
    topic = spark.read.parquet(table_path(folder, "sensor_csv_topic"))
    times = {r.msg_id: r.time_stamp for r in sensors.sensor_csv_decode(spark, folder).collect()}
    groups = defaultdict(list)
    for r in topic.select("msg_id", "topic", "publish_time").collect():
        groups[r.topic, r.publish_time.replace(minute=0, second=0, microsecond=0)].append(r)
    found = {(r.topic, r.hour): tuple(r)[2:] for r in sensors.delivery_report(topic).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        each = {r.msg_id: r for r in rows}
        delays = sorted((r.publish_time - times[i]) // MICROSECOND for i, r in each.items() if times.get(i))
        reached = [delays[math.ceil(share * len(delays)) - 1] if delays else None for share in (0.5, 0.99, 1)]
        accepted = sum(i in times for i in each)
        assert found[key] == (len(each), len(rows) - len(each), accepted, len(each) - accepted, *reached)


def _broken(known, rows):
    """Breaks by going through the changes of each id in order."""
    known, last = dict(known), {}
    for id_, image, adds, op, seq, _ in sorted(rows, key=lambda r: r[4:]):
        if (op != "r" and id_ in known) if adds else known.get(id_, "nothing") != image:
            yield id_, seq, last.get(id_)
        last[id_] = seq
        known.pop(id_, None)
        if adds:
            known[id_] = image


@pytest.mark.parametrize("slices", [1, 5])
def test_lost_changes_are_found_by_what_follows_them(spark, sf, slices):
    snapshot = spark.read.parquet(table_path(sf, "user_info"))
    topic = spark.read.parquet(table_path(sf, "user_change_topic"))
    assert users.lost_changes(snapshot, topic).count() == 0
    rows = users.cl.expand_changes(users.cl.dedup_changes(users.cl.table_changes(users.cl.parse_envelopes(topic), "crm", "user")), with_op=True)
    rows = rows.where(F.col("_seq") % 7 != 3).cache()
    known = {r.id: (r.name, r.age) for r in snapshot.collect()}
    want = Counter(_broken(known, [(r.id, (r.name, r.age), r._kind in ("+I", "+U"), r._op, r._seq, r._step) for r in rows.collect()]))
    assert want and Counter(map(tuple, broken_changes(snapshot, rows, "id", ["name", "age"], slices).collect())) == want


def test_grid_carries_the_latest_reading_on(spark):
    at = lambda minute, second=0: datetime(2026, 3, 2, 0, minute, second)
    # Made-up readings: one from before the grid, two at one time, one after the grid.
    rows = [(1, datetime(2026, 3, 1), 5.0), (1, at(10), 1.0), (1, at(10), 2.0), (1, at(10, 1), 3.0), (2, at(25), 7.0), (2, at(50), 8.0)]
    readings = spark.createDataFrame(rows, "tag_id INT, time_stamp TIMESTAMP_NTZ, value DOUBLE")
    found = sensors.on_grid(readings, at(0), at(30), timedelta(minutes=10)).orderBy("tag_id", "grid_time").collect()
    assert [(r.tag_id, r.grid_time.minute, r.value) for r in found] == [(1, 0, 5.0), (1, 10, 2.0), (1, 20, 3.0), (1, 30, 3.0), (2, 30, 7.0)]
