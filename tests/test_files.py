"""CSV files whose records span lines, read in many splits."""

import csv
import io
import random
from collections import Counter

import pytest

from sluice.sources import files

SCHEMA = "name STRING, age INT, sex STRING"


@pytest.fixture()
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _write(path, rows, line_end):
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end).writerows(rows)
    path.write_bytes(text.getvalue().encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_is_read_in_many_splits(spark, small_splits, tmp_path, line_end):
    pick = random.Random(8)
    names = ["a", "é, b", 'say ""', "two\nlines", "\n\n\n", '"\n,"', " padded "]
    for part in range(2):
        rows = [(pick.choice(names), i, "x") for i in range(3000)]
        # Splits without line breaks in quotes, and a record that is longer than a split.
        rows[500:1200] = [("plain", i, "y") for i in range(700)]
        rows[1500] = ("long\n" * 5000 if part else "z", 1, "w")
        _write(tmp_path / f"{part}.csv", rows, line_end)
    frame = files.read_csv(spark, str(tmp_path), SCHEMA)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    whole = files.read_csv(spark, str(tmp_path), SCHEMA, whole_files=True)
    assert Counter(map(tuple, frame.collect())) == Counter(map(tuple, whole.collect()))


def test_malformed_records_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,1,x\nb,no number,x\n")
    with pytest.raises(Exception, match="MALFORMED"):
        files.read_csv(spark, str(tmp_path), SCHEMA).collect()
