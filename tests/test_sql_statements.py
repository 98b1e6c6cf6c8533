"""Queries checked against the SQL stated beside their code, run on DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from sluice.plans import sensors, warehouse
from sluice.plans.common import table_path

CASES = [
    (warehouse.topic_scan, warehouse.TOPIC_MESSAGES_SQL, False),
    (warehouse.message_dedup, warehouse.DISTINCT_MESSAGES_SQL, False),
    (warehouse.sensor_first_rows, warehouse.FIRST_READINGS_SQL, True),
    (warehouse.conform_schema, warehouse.DECLARED_USERS_SQL, False),
    (warehouse.warehouse_to_print, warehouse.USER_PRINT_LINES_SQL, False),
    (warehouse.csv_export, warehouse.USER_CSV_RECORDS_SQL, False),
    (warehouse.json_export, warehouse.USER_JSON_RECORDS_SQL, False),
    (sensors.sensor_resample, sensors.READINGS_ON_GRID_SQL, False),
]


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else (bytes(v) if isinstance(v, (bytes, bytearray)) else v)
                 for v in row)


def _duckdb(folder, sql):
    con = duckdb.connect()
    for name in ("sensor_csv_topic", "sensor_readings", "user_info"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return [_norm(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_query_equals_its_sql(spark, request, which, query, sql, ordered):
    folder = request.getfixturevalue(which)
    got = [_norm(r) for r in query(spark, folder).collect()]
    want = _duckdb(folder, sql)
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want)
