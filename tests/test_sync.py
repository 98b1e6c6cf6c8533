"""Replication of all tables of a change log, against a plain loop over the log."""

import json
from collections import Counter
from datetime import datetime

import pytest

from sluice.plans import sync, users
from sluice.plans.common import REJECTS_SCHEMA, table_path
from sluice.sinks import tables


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _replayed(payloads):
    """(db, table, id) to the last image, by going through the log in order."""
    changes = []
    for payload in payloads:
        try:
            e = json.loads(payload.decode())
            changes.append((e["seq"], e["op"], e["source"]["db"], e["source"]["table"], e["before"], e["after"]))
        except (ValueError, KeyError, TypeError):
            continue
    held = {}
    for _, op, db, table, before, after in sorted(changes, key=lambda c: c[0]):
        if op in "ud":
            held.pop((db, table, before["id"]), None)
        if op != "d":
            held[db, table, after["id"]] = after
    return held


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_every_table_of_the_log_is_replicated(spark, request, which):
    folder = request.getfixturevalue(which)
    topic = spark.read.parquet(table_path(folder, "user_change_topic")).where("value IS NOT NULL")
    want = _replayed(bytes(r.value) for r in topic.select("value").collect())
    rows = sync.database_sync(spark, folder).collect()
    assert Counter(map(tuple, rows)) == Counter((*key, name, _text(value)) for key, image in want.items() for name, value in image.items())
    found = {}
    for r in rows:
        if (r.db, r.table_name) == ("crm", "user"):
            found.setdefault(r.id, {})[r.field] = r.value
    state = {r.id: {"id": str(r.id), "name": r.name, "age": r.age if r.age is None else str(r.age)} for r in users.current_state(spark, folder).collect()}
    assert found == state


def test_tables_and_fields_that_appear_later(spark, scratch):
    tables.create_table(spark, f"{scratch}/quarantine", REJECTS_SCHEMA)
    sent = []

    def arrive(*changes):
        # Made-up changes: operation, table, image before, image after, position.
        schema = "msg_id LONG, topic STRING, publish_time TIMESTAMP_NTZ, msg_key STRING, value BINARY"
        rows = []
        for op, table, before, after, seq in changes:
            sent.append(seq)
            envelope = {"op": op, "before": before, "after": after, "source": {"db": "d.b", "table": table}, "seq": seq}
            rows.append((len(sent), "t", datetime(2026, 1, 1), None, json.dumps(envelope).encode()))
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/topic")
        sync.stream_all_tables(spark, f"{scratch}/topic", f"{scratch}/tables", f"{scratch}/quarantine", f"{scratch}/checkpoint")
        return sync.synced_tables(spark, f"{scratch}/tables")

    assert arrive(("c", "a/b", None, {"id": 1, "x": None}, 5), ("c", "a/b", None, {"id": 2, "x": "é"}, 6)) == [("d.b", "a/b")]
    assert arrive(("u", "a/b", {"id": 1}, {"id": 3, "y": 12345678901234567890}, 9), ("c", "A", None, {"id": 1}, 7), ("d", "a/b", {"id": 2}, None, 4),
                  ("c", None, None, {"id": 1}, 10), ("c", "A", None, {"x": 1}, 11), ("u", "A", {"id": 1}, None, 12)) == [("d.b", "A"), ("d.b", "a/b")]
    held = sync.synced_columns(spark, f"{scratch}/tables", "d.b", "a/b")
    assert held.columns == ["id", "x", "y"] and sorted(map(tuple, held.collect())) == [("2", "é", None), ("3", None, "12345678901234567890")]
    assert Counter(r.reason for r in tables.read_table(spark, f"{scratch}/quarantine").collect()) == {"no_table": 1, "no_id": 1, "no_after": 1}
