"""Files that several tasks write: one file, whole and in order."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from pricelens.sinks.exports import CSV_OPTIONS
from pricelens.sinks.files import write_single_file


def _local(path):
    return path.removeprefix("file:")


def test_parts_are_joined_in_order(spark, scratch):
    rows = spark.range(1000).select("id", F.concat(F.lit('a "b",\n'), "id").alias("text"))
    ordered = rows.repartition(7).repartitionByRange(5, "id").sortWithinPartitions("id")
    assert ordered.rdd.getNumPartitions() == 5
    want = [[str(i), f'a "b",\n{i}'] for i in range(1000)]
    with open(_local(write_single_file(ordered, f"{scratch}/a.csv", "csv", **CSV_OPTIONS)), newline="") as f:
        assert list(csv.reader(f)) == [["id", "text"], *want]
    with open(_local(write_single_file(ordered, f"{scratch}/a.jsonl", "json"))) as f:
        assert [[str(r["id"]), r["text"]] for r in map(json.loads, f)] == want


def test_no_rows_and_taken_names(spark, scratch):
    none = spark.range(0)
    with open(_local(write_single_file(none, f"{scratch}/none.csv", "csv", **CSV_OPTIONS))) as f:
        assert f.read() == "id\n"
    with open(_local(write_single_file(none, f"{scratch}/none.jsonl", "json"))) as f:
        assert f.read() == ""
    with pytest.raises(FileExistsError):
        write_single_file(none, f"{scratch}/none.csv", "csv")
