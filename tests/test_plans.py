"""Physical plans: no Python evaluation, no shuffle where a job needs none, pruned scans."""

from sluice.plans import sensors, students, users, warehouse
from sluice.plans.common import table_path
from sluice.sources.topics import read_topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan):
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"))


def test_decoders_run_without_python_or_shuffle(spark, sf):
    for df in (sensors.sensor_csv_decode(spark, sf), sensors.sensor_json_decode(spark, sf),
               students.student_csv_decode(spark, sf), users.retract_stream(spark, sf).limit(0).select("id")):
        plan = _plan(df)
        assert _no_python(plan), plan
    for name, decode in (("sensor_csv_topic", sensors.decode_sensor_csv),
                         ("sensor_json_topic", sensors.decode_sensor_json)):
        messages = read_topic(spark, table_path(sf, name))
        assert "Exchange" not in _plan(decode(messages))


def test_decoders_parse_each_message_once(spark, sf):
    plan = sensors.sensor_csv_decode(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert plan.count("split(") == 1


def test_current_state_aggregates_before_the_shuffle(spark, sf):
    plan = _plan(users.current_state(spark, sf))
    assert "partial_max_by" in plan
    assert _no_python(plan)


def test_scan_prunes_columns(spark, sf):
    plan = warehouse.conform_schema(spark, sf).select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan or "struct<id:bigint>" in plan


def test_first_rows_is_a_top_n(spark, sf):
    assert "TakeOrderedAndProject" in _plan(warehouse.sensor_first_rows(spark, sf))
