"""Comparing and publishing refreshed rates, provider ids by name, and reading exports back. All rows are made up."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from pricelens.operators.provider_ids import assign_provider_ids
from pricelens.operators.publishing import held_back_rates, publication_report, published_rates, refresh_state_diff
from pricelens.schemas import conform
from pricelens.sinks.exports import export_rates_csv, export_rates_jsonl
from pricelens.sources.exported import _numbered_lines, read_exported_csv, read_exported_jsonl, reload_exports

FIELDS = "hospital_key string, payer_name string, negotiated_amount double, source_row_index long, extracted_at timestamp"
OLD, NEW = datetime(2026, 1, 5), datetime(2026, 2, 5)


def _rates(spark, rows, at=OLD):
    return conform(spark.createDataFrame([(*r, at) for r in rows], FIELDS))


def test_every_row_is_paired_once(spark):
    before = _rates(spark, [("a", "p1", 100.0, 1), ("a", "p1", 100.0, 1), ("a", "p2", 50.0, 2), ("b", None, None, None)])
    after = _rates(spark, [("a", "p1", 100.0, 1), ("a", "p1", 100.0, 9), ("a", "p2", 60.0, 2), ("a", "p3", 1.0, 3),
                           ("c", "p1", 1.0, 1)], NEW)
    rows = {r[0]: tuple(r[1:]) for r in refresh_state_diff(before, after).collect()}
    # rows before and after, unchanged, moved, changed, removed, added
    assert rows == {"a": (3, 4, 1, 1, 1, 0, 1), "b": (1, 0, 0, 0, 0, 1, 0), "c": (0, 1, 0, 0, 0, 0, 1)}
    back = {r[0]: tuple(r[1:]) for r in refresh_state_diff(after, before).collect()}
    assert back["a"] == (4, 3, 1, 1, 1, 1, 0)
    assert refresh_state_diff(before.limit(0), after.limit(0)).count() == 0


def test_bad_refresh_keeps_earlier_rates(spark):
    before = _rates(spark, [("good", "p", 1.0, 1), ("bad", "p", 1.0, 1), ("bad", "p", 1.0, 1), ("gone", "p", 1.0, 1)])
    after = _rates(spark, [("good", "p", 2.0, 1), ("good", "p", 2.0, 2), ("good", "p", None, 3), ("bad", "p", 2.0, 1),
                           ("bad", "p", None, 2), ("new", "p", None, 1)], NEW)
    report = publication_report(before, after)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {
        "good": (3, 1 / 3, True, None, 3), "bad": (2, 0.5, False, "null_amounts", 2),
        "gone": (0, None, False, "no_rows", 1), "new": (1, 1.0, False, "null_amounts", 0)}
    published = published_rates(before, after, report)
    found = sorted((r.hospital_key, r.extracted_at) for r in published.collect())
    assert found == [("bad", OLD), ("bad", OLD), ("gone", OLD), ("good", NEW), ("good", NEW), ("good", NEW)]
    assert {(r.hospital_key, r.reason) for r in held_back_rates(after, report).collect()} == {
        ("bad", "null_amounts"), ("new", "null_amounts")}
    again = published_rates(published, after, publication_report(published, after))
    assert sorted(map(str, again.collect())) == sorted(map(str, published.collect()))


def test_provider_ids_by_name_and_state(spark):
    long_name = "The Very Long Name of a Regional Medical Center in Springfield County"
    hospitals = spark.createDataFrame(
        [("stated", "Any", "TX", "12345"), ("one", "St. Mary's  Hospital", "tx ", " "), ("two", "General Hospital", "TX", None),
         ("cut", long_name, "TX", None), ("elsewhere", "St Mary s Hospital", "OH", None), ("blank", " ", "TX", None),
         ("longer", "General Hospital West", "TX", None)], "hospital_key string, hospital_name string, state string, ccn string")
    bench = spark.createDataFrame(
        [("450001", "ST MARY'S HOSPITAL", "TX"), ("450001", "ST MARY'S HOSPITAL", "TX"), ("450003", "GENERAL HOSPITAL", "TX"),
         ("450002", "General-Hospital", "TX"), ("450004", long_name[:50].upper(), "TX"), ("450005", None, "TX")],
        "ccn string, provider_name string, state string")
    rows = {r.hospital_key: (r.ccn, r.method, r.candidates) for r in assign_provider_ids(hospitals, bench).collect()}
    assert rows == {
        "stated": ("012345", "config_ccn", []), "one": ("450001", "name_state", ["450001"]),
        "two": (None, "ambiguous", ["450002", "450003"]), "cut": ("450004", "name_state", ["450004"]),
        "elsewhere": (None, "none", []), "blank": (None, "none", []), "longer": (None, "none", [])}


def test_exports_read_back_equal(spark, scratch):
    texts = ['say "hi", 5" screw', " two\nlines ", "back\\slash", "0012", "Größe", None, "a,b", '"', "x\r\ny", "\\\""]
    rates = _rates(spark, [("a", t, 0.1 + i, i) for i, t in enumerate(texts)])
    export_rates_csv(rates, scratch).unpersist()
    export_rates_jsonl(rates, scratch)
    back = reload_exports(spark, os.path.join(scratch, "combined.csv"), os.path.join(scratch, "combined.jsonl"))
    wanted = sorted(map(str, rates.collect()))
    for kind in ("csv", "jsonl"):
        assert sorted(map(str, back.where(f"export_format = '{kind}'").drop("export_format").collect())) == wanted


def test_csv_exports_are_read_in_parts(spark, scratch):
    rates = _rates(spark, [("a", f'p{k}\n"{k}",\n\n' if k % 3 else f"p{k}", 0.5 + k, k) for k in range(60)])
    export_rates_csv(rates, scratch).unpersist()
    path = os.path.join(scratch, "combined.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        lines = _numbered_lines(spark, path).withColumn("part", F.spark_partition_id()).orderBy("line_no").collect()
        back = read_exported_csv(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.part for r in lines}) > 5 and len({r.line_no for r in lines}) == len(lines)
    with open(path.removeprefix("file:"), newline="") as f:
        assert "".join(r.text + "\n" for r in lines) == f.read()
    assert sorted(map(str, back)) == sorted(map(str, rates.collect()))


def test_json_lines_that_are_no_rates_are_skipped(spark, scratch):
    lines = ['{"payer_name": "p", "hospital_key": "a"}', "", "[1]", "7", '"text"', "null", '[{"payer_name": "q"}]']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(scratch)
    assert [(r.hospital_key, r.payer_name) for r in read_exported_jsonl(spark, scratch).collect()] == [("a", "p")]
