"""Rates stored per hospital and combined again. Hospitals and amounts are made up."""

import pytest

from pricelens.schemas import CANONICAL_DDL
from pricelens.sinks.partitioned import combine_hospital_rates, write_by_hospital


def test_chosen_hospitals_are_combined(spark, scratch):
    names = [c.split()[0] for c in CANONICAL_DDL.split(", ")]
    rows = [("007", 1.0), ("007", 1.0), ("7", 2.0), ("A b", 3.0), ("a b", None)]
    values = [tuple({"hospital_key": key, "negotiated_amount": amount}.get(n) for n in names) for key, amount in rows]
    write_by_hospital(spark.createDataFrame(values, CANONICAL_DDL), scratch)
    roster = spark.createDataFrame([(k,) for k in ("007", "7", "A b", "new")], "hospital_key string")

    def combined(keys=None):
        found = combine_hospital_rates(spark, scratch, roster, keys)
        assert found.columns == names
        return sorted((r.hospital_key, r.negotiated_amount) for r in found.collect())

    assert combined() == sorted(rows)
    assert combined(["007", "new"]) == rows[:2] and combined({"7", "A b"}) == rows[2:4]
    with pytest.raises(ValueError, match="07, a b"):
        combined(["7", "a b", "07"])
    for nothing in ([], ["new"]):
        with pytest.raises(ValueError, match="no chosen hospital"):
            combined(nothing)
