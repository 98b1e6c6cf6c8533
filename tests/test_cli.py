import uuid

from sluice.__main__ import main
from sluice.plans import sensors, sync, upkeep, users
from sluice.plans.common import table_path
from sluice.sinks import tables


def test_cli_creates_tables_and_ingests(spark, sf, scratch):
    readings, rejects = f"{scratch}/readings", f"{scratch}/rejects"
    main(["create-table", readings, "time_stamp TIMESTAMP_NTZ, value DOUBLE, quality_stamp INT, tag_id INT"])
    main(["create-table", rejects, "msg_id BIGINT, reason STRING, payload BINARY"])
    args = ["--topic", table_path(sf, "sensor_csv_topic"), "--target", readings, "--quarantine", rejects,
            "--checkpoint", f"{scratch}/ck"]
    main(["ingest", *args])
    main(["ingest", *args])
    assert tables.read_table(spark, readings).count() == sensors.sensor_csv_decode(spark, sf).count()
    loads = len(tables.current_loads(spark, readings))
    main(["compact", readings])
    assert len(tables.current_loads(spark, readings)) <= loads
    assert tables.read_table(spark, readings).count() == sensors.sensor_csv_decode(spark, sf).count()
    main(["create-table", f"{scratch}/differences", upkeep.DIFFERENCES_SCHEMA])
    main(["reconcile", "--topic", table_path(sf, "sensor_csv_topic"), "--target", readings, "--report", f"{scratch}/differences"])
    assert tables.read_table(spark, readings).count() == sensors.sensor_csv_decode(spark, sf).dropDuplicates(["msg_id"]).count()


def test_cli_replicates_all_tables(spark, sf, scratch):
    main(["create-table", f"{scratch}/rejects", "msg_id BIGINT, reason STRING, payload BINARY"])
    for _ in range(2):
        main(["replicate-all", "--topic", table_path(sf, "user_change_topic"), "--root", f"{scratch}/tables",
              "--quarantine", f"{scratch}/rejects", "--checkpoint", f"{scratch}/ck"])
    assert ("crm", "user") in sync.synced_tables(spark, f"{scratch}/tables")
    assert sync.synced_rows(spark, f"{scratch}/tables", "crm", "user").count() == users.current_state(spark, sf).count()
