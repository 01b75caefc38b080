"""Payer comparison, price estimates, rate history and publication rules on rows that the tests make up."""

import random
from collections import Counter
from statistics import median

from pricelens.operators.compliance import publication_compliance
from pricelens.operators.dashboard import load_dashboard_rates
from pricelens.operators.price_estimates import estimate_commercial_prices
from pricelens.operators.rate_history import RATE_COLUMNS, add_run, rates_in_run, read_history

RATE = "hospital_key string, procedure_code string, charge_methodology string, payer_name string, negotiated_amount double"


def test_estimates_leave_out_the_provider_itself(spark):
    rng = random.Random(7)
    states = {f"{i:06d}": rng.choice(["TX", "tx ", "OH", "NV", None, " "]) for i in range(1, 40)} | {"000050": "ME", "000051": "ME"}
    paid = {ccn: 0.0 if ccn == "000003" else 1000.0 + int(ccn) for ccn in states}
    rated = {ccn: [rng.choice([1.0, 1.5, 2.0, 3.0]) for _ in range(rng.randint(1, 4))] for ccn in states if rng.random() < 0.5 or ccn == "000050"}
    rated.pop("000051", None)
    rates = [(str(int(ccn)), r, 100.0, 100.0) for ccn, values in rated.items() for r in values] + [("1", 101.0, 100.0, 100.0)]
    rates = spark.createDataFrame(rates, "ccn string, commercial_to_medicare_ratio double, negotiated_amount double, cms_avg_mdcr_pymt_amt double")
    providers = spark.createDataFrame([(ccn, s, paid[ccn]) for ccn, s in states.items()], "ccn string, state string, avg_mdcr_pymt_amt double")
    found = {r.ccn: r for r in estimate_commercial_prices(load_dashboard_rates(rates), providers).collect()}
    shown = [ccn for ccn in states if paid[ccn]]
    own = {ccn: median(rated[ccn]) for ccn in shown if ccn in rated}
    place = lambda ccn: (states[ccn] or "").strip().upper()
    assert set(found) == set(shown)
    for ccn in shown:
        near = [own[x] for x in own if x != ccn and place(x) and place(x) == place(ccn)]
        peers = near or [own[x] for x in own if x != ccn]
        row = found[ccn]
        assert (row.own_ratio, row.basis, row.peers) == (own.get(ccn), "state" if near else "national", len(peers))
        assert abs(row.expected_ratio - median(peers)) < 1e-9 and abs(row.estimated_amount - median(peers) * paid[ccn]) < 1e-6
    assert found["000050"].basis == "national" and found["000051"].basis == "state"


def test_estimates_without_peers(spark):
    providers = spark.createDataFrame([("000001", "TX", 10.0)], "ccn string, state string, avg_mdcr_pymt_amt double")
    rates = spark.createDataFrame([("1", 2.0, 1.0, 1.0)], "ccn string, commercial_to_medicare_ratio double, negotiated_amount double, cms_avg_mdcr_pymt_amt double")
    for given, own in ((rates, 2.0), (rates.limit(0), None)):
        assert [tuple(r) for r in estimate_commercial_prices(load_dashboard_rates(given), providers).collect()] == [
            ("000001", "TX", 10.0, own, None, 0, None, None)]


def test_history_gives_back_every_run(spark, scratch):
    rng = random.Random(3)
    schema = "hospital_key string, payer_name string, negotiated_amount double, source_row_index long"
    runs = [[(rng.choice("ab"), rng.choice(["P", None]), rng.choice([1.0, 2.0, None]), i) for i in range(12)] for _ in range(3)] + [[]]
    for number, rows in enumerate(runs, 1):
        add_run(spark, scratch, spark.createDataFrame(rows, schema), number)
    history = read_history(spark, scratch)
    before = Counter(map(tuple, history.collect()))
    assert max(before.values()) == 1
    named = RATE_COLUMNS.index("hospital_key"), RATE_COLUMNS.index("payer_name"), RATE_COLUMNS.index("negotiated_amount")
    for number, rows in enumerate(runs, 1):
        found = Counter(tuple(r[i] for i in named) for r in rates_in_run(history, number).collect())
        assert found == Counter(row[:3] for row in rows)
    add_run(spark, scratch, spark.createDataFrame([], schema), 4)
    assert Counter(map(tuple, read_history(spark, scratch).collect())) == before


def test_a_rate_that_only_moves_keeps_its_stretch(spark, scratch):
    schema = "hospital_key string, negotiated_amount double, source_row_index long"
    for number, rows in enumerate(([("a", 1.0, 4), ("a", 2.0, 5)], [("a", 1.0, 9), ("a", 2.0, 5), ("a", 2.0, 6)]), 1):
        add_run(spark, scratch, spark.createDataFrame(rows, schema), number)
    found = {(r.negotiated_amount, r.copies, r.valid_from, r.valid_to) for r in read_history(spark, scratch).collect()}
    assert found == {(1.0, 1, 1, None), (2.0, 1, 1, 2), (2.0, 2, 2, None)}


def test_publication_rules(spark):
    hospitals = spark.createDataFrame([(k,) for k in "abcde"], "hospital_key string")
    manifest = spark.createDataFrame([("a", "ok", 2), ("b", "ok", 0), ("c", "http_error", 0), ("d", "ok", 1)], "hospital_key string, index_status string, entry_count int")
    files = spark.createDataFrame([
        ("a", "123456789_a-hospital_standardcharges.CSV", "v3", " 2026-02-28 "), ("b", "12345678_b_standardcharges.csv", "v2", "2026-02-30"),
        ("d", "123456789__standardcharges.json", "v3", "1/2/2026")], "hospital_key string, file_name string, family string, last_updated_on string")
    found = {r.hospital_key: r.violations for r in publication_compliance(hospitals, manifest, files).collect()}
    assert found == {"a": [], "b": ["no_index_entry", "bad_file_name", "old_template", "no_update_date"], "c": ["no_index", "no_price_file"],
                     "d": ["bad_file_name", "no_update_date"], "e": ["no_index", "no_price_file"]}
