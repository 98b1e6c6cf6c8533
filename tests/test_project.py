from sluice.operators.project import limit_rows, project_columns, quote_identifier, select_all


def test_quote_identifier_escapes_backquotes():
    assert quote_identifier("user") == "`user`"
    assert quote_identifier("a`b") == "`a``b`"


def test_select_all_over_a_reserved_name(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "`value` INT, `table` STRING")
    got = select_all(df, "user")
    assert got.columns == ["value", "table"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, None)]
    odd = select_all(df, "odd`name")
    assert odd.count() == 2


def test_project_and_limit(spark):
    df = spark.createDataFrame([(i, i * 2, str(i)) for i in range(10)], "a INT, `value` INT, c STRING")
    assert project_columns(df, ["c", "value"]).columns == ["c", "value"]
    assert limit_rows(df, 3).count() == 3
    assert [r.a for r in limit_rows(df, 3, order_by=["a"]).collect()] == [0, 1, 2]
