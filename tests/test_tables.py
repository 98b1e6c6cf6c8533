from sluice.sinks import tables


def _rows(spark, path, **kw):
    return sorted(tuple(r) for r in tables.read_table(spark, path, **kw).collect())


def test_loads_replace_themselves(spark, scratch):
    path = f"{scratch}/t"
    tables.create_table(spark, path, "k INT, v STRING")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    tables.write_load(df, path, "batch-1")
    tables.write_load(df, path, "batch-1")
    tables.write_load(df.limit(1), path, "batch-2")
    assert len(_rows(spark, path)) == 3


def test_broker_columns_map_to_the_topic_schema(spark):
    from datetime import datetime

    from sluice.sources.topics import TOPIC_SCHEMA, from_broker_columns

    # Broker records as a broker source would expose them; made up for the test.
    rows = [(bytearray(b"1001"), bytearray(b"a,b"), "t", 0, 5, datetime(2026, 3, 2, 1, 2, 3)),
            (None, None, "t", 3, 7, datetime(2026, 3, 2, 1, 2, 4))]
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                                     "timestamp TIMESTAMP")
    got = from_broker_columns(df)
    assert got.schema == TOPIC_SCHEMA or [f.name for f in got.schema.fields] == TOPIC_SCHEMA.fieldNames()
    out = sorted(got.collect(), key=lambda r: r.msg_id)
    assert [r.msg_id for r in out] == [5, (3 << 40) + 7]
    assert out[0].msg_key == "1001" and bytes(out[0].value) == b"a,b" and out[1].value is None
