"""Column cleaning on small built rows, odd values included."""

import time

import pytest
from pyspark.sql import functions as F

from pricelens.functions import cleaning as c


def _apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_ccn(spark):
    got = _apply(spark, c.normalize_ccn, [" 10001 ", "0100001", "010001", "", None, "AB12", "1"])
    assert got == ["010001", "100001", "010001", None, None, "AB12", "000001"]


def test_zip5(spark):
    assert _apply(spark, c.normalize_zip5, ["2139", "021390", " ", None]) == ["02139", "021390", None, None]


def test_payer_names(spark):
    got = _apply(spark, c.normalize_payer_name, ["Northstar  Health  Plan", "NORTHSTAR-HEALTH plan!", "  ", None])
    assert got == ["northstar health plan", "northstar health plan", None, None]


@pytest.mark.parametrize("raw,amount,bad", [
    ("1,200.00", 1200.0, False), ("$5", None, True), ("N/A", None, False), ("not payable", None, False),
    ("0", 0.0, False), ("-12.00", -12.0, False), ("999999999", 999999999.0, False), ("50%", None, True),
    ("nan", None, True), ("1e3", 1000.0, False), ("\t7.5 ", 7.5, False), (None, None, False), ("", None, False),
])
def test_amounts(spark, raw, amount, bad):
    assert _apply(spark, c.parse_amount, [raw]) == [amount]
    assert _apply(spark, c.amount_is_bad, [raw]) == [bad]


def test_codes_and_types(spark):
    assert _apply(spark, c.normalize_billing_code, ["470.00", " 0470 ", "27447", ""]) == ["470", "0470", "27447", None]
    assert _apply(spark, c.normalize_code_type, ["ms drg", " CPT ", "apr-drg"]) == ["MSDRG", "CPT", "APR-DRG"]


def test_ein_and_family(spark):
    names = ["123456789_x_standardcharges.csv", "12345678_x.csv", "ab3456789_x.csv"]
    assert _apply(spark, c.ein_from_file_name, names) == ["123456789", None, None]
    versions = ["2.0.0", "V3.0.0_Wide_CSV_Format", "1.2.0", "version 3", None, "10.1"]
    assert _apply(spark, c.template_family, versions) == ["v2", "v3", "v2", "v3", "unknown", "unknown"]


def test_whitespace_is_trimmed_in_one_pass(spark):
    odd = "\t\r\n\x0b\x85\u00a0\u1680\u2003\u2028\u202f\u205f\u3000 "
    assert _apply(spark, c.strip, [f"{odd}a b{odd}", odd, "", None, "\u200bx"]) == ["a b", "", "", None, "\u200bx"]
    long = f"a{' ' * 400_000}b"
    began = time.perf_counter()
    assert _apply(spark, c.strip, [f" {long} "]) == [long]
    assert time.perf_counter() - began < 15  # a search from each of these spaces takes minutes
