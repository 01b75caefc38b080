"""Cells, fields and rows that are easy to lose. All values are made up for the tests."""

from pyspark.sql import functions as F

from pricelens.operators.csv_records import number_records, split_cells
from pricelens.operators.discovery import validate_roster
from pricelens.operators.json_items import depth_delta
from pricelens.operators.ratio_stats import assign_payer_groups
from pricelens.sinks import snapshots


def test_cells_keep_their_place(spark):
    long = "x" * 100_000
    cases = {",470,MS-DRG,x": ["", "470", "MS-DRG", "x"], 'a,"b,""c""",': ["a", 'b,"c"', ""], "": [""],
             '5" screw,2': ['5" screw', "2"], f'"{long}",{long}': [long, long]}
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", split_cells(F.col("text")).alias("cells"))
    assert {r.text: r.cells for r in rows.collect()} == cases


def test_inch_mark_does_not_join_records(spark):
    lines = ["name,size", '5" screw,1', 'bolt,"two', 'lines"', "nut,3"]
    rows = spark.createDataFrame([(1, k, t) for k, t in enumerate(lines)], "file_id long, line_no long, text string")
    assert [r.record_no for r in number_records(rows).orderBy("line_no").collect()] == [0, 1, 2, 2, 3]


def test_long_json_string_has_no_depth(spark):
    text = '{"a": "' + "[{" * 50_000 + '"'
    assert spark.createDataFrame([(text,)], "text string").select(depth_delta(F.col("text"))).first()[0] == 1


def test_blank_keys_are_set_aside(spark):
    row = {"hospital_name": "A", "state": "NY", "tier": 1, "website_root": "w", "ccn": None, "cms_hpt_index_url": None,
           "mrf_url": None, "source_page_url": None}
    schema = ("hospital_key string, hospital_name string, state string, tier int, website_root string, ccn string, "
              "cms_hpt_index_url string, mrf_url string, source_page_url string")
    roster = spark.createDataFrame([{"hospital_key": k, **row} for k in ("a", "", " ")], schema)
    valid, aside = validate_roster(roster)
    assert (valid.count(), aside.count()) == (1, 2)


def test_many_payer_group_rules(spark):
    rules = spark.createDataFrame([(k, k, f"g{k}", f"^payer {k}$") for k in range(1001)],
                                  "rule_id int, priority int, group_name string, pattern string")
    rates = spark.createDataFrame([("Payer 1000",), ("other",), (None,)], "payer_name string")
    assert {r.payer_name: r.group_name for r in assign_payer_groups(rates, rules).collect()} == {
        "Payer 1000": "g1000", "other": None, None: None}


def test_empty_partitioned_snapshot_is_readable(spark, scratch):
    none = spark.createDataFrame([], "a int, k string")
    assert snapshots.write_version(none, scratch, 1, partition_by=["k"]).count() == 0
    assert snapshots.read_latest(spark, scratch, schema="a int, k string").count() == 0
