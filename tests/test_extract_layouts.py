"""The same negotiated rates published as tall CSV, wide CSV, JSON and JSON lines extract alike."""

import pytest

from landing_zone import write_zone
from pricelens.plans import landing

PREAMBLE = (b"hospital_name,last_updated_on,version,location_name,hospital_address\n"
            b'Tall General,2026-01-01,2.0.0,Tall General Main,"1 Main St, Town, ST"\n')

TALL = PREAMBLE + (
    b"Description , Code | 1,code|1|type,standard_charge|gross,standard_charge|discounted_cash,payer_name,plan_name,"
    b"standard_charge|negotiated_dollar,standard_charge|negotiated_percentage,estimated_amount,"
    b"standard_charge|methodology\n"
    b'"Total knee arthroplasty, left",27447,CPT,50000,40000,Acme Health,PPO,"1,200.00",,,case rate\n'
    b'"Total knee arthroplasty, left",27447,CPT,50000,40000,Beta Care,HMO,,,9876.54,fee schedule\n'
    b'"Total knee\narthroplasty, right",27447, cpt ,50000,40000,Gamma Plan,Member\x92s Choice,,50%,,other\n'
    b"Kidney procedure,469,APR-DRG,1,1,Acme Health,PPO,5,,,case rate\n")

WIDE = PREAMBLE + (
    b"description,code|1,code|1|type,standard_charge|gross,standard_charge|discounted_cash,"
    b"standard_charge|Acme Health|PPO|negotiated_dollar,standard_charge|Acme Health|PPO|methodology,"
    b"standard_charge|Beta Care|HMO|negotiated_dollar,standard_charge|Beta Care|HMO|estimated_amount,"
    b"standard_charge|Beta Care|HMO|methodology\n"
    b"Total knee arthroplasty,27447.00,CPT,50000,40000,1200,case rate,,9876.54,fee schedule\n"
    b"Office visit,99213,CPT,100,80,90,case rate,,,\n")

ITEM = (b'{"description": "Total knee arthroplasty", "code_information": [{"code": 27447, "type": "CPT"}], '
        b'"standard_charges": [{"setting": "inpatient", "gross_charge": "50000", "payers_information": ['
        b'{"payer_name": "Acme Health", "plan_name": "PPO", "negotiated_dollar": 1200, "methodology": "case rate"}, '
        b'{"payer_name": "Beta Care", "plan_name": "HMO", "estimated_amount": "9876.54", '
        b'"methodology": "fee schedule"}]}]}')
OTHER = (b'{"description": "Office visit", "code_information": [{"code": "99213", "type": "CPT"}], '
         b'"standard_charges": []}')

JSON = (b'{"hospital_name": "Json General", "version": "2.0.0", "standard_charge_information": [\n'
        + ITEM + b",\n" + OTHER + b"\n]}\n")
JSONL = ITEM + b"\n\n" + OTHER + b"\n"

CORE = ["procedure_code", "match_method", "payer_name", "plan_name", "negotiated_amount", "negotiated_value_source"]


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("zone"))
    return write_zone(spark, root, [
        ("tallh", "111111111_tallh_standardcharges.csv", TALL),
        ("wideh", "222222222_wideh_standardcharges.csv", WIDE),
        ("jsonh", "333333333_jsonh_standardcharges.json", JSON),
        ("jsonlh", "444444444_jsonlh_standardcharges.jsonl", JSONL),
    ])


@pytest.fixture(scope="module")
def rates(spark, zone):
    return landing.extract_rates(spark, zone).collect()


def _core(rows, key):
    return sorted(tuple(r[c] for c in CORE) for r in rows if r["hospital_key"] == key
                  and r["payer_name"] in ("Acme Health", "Beta Care"))


def test_layouts_agree(rates):
    want = [("27447", "hcpcs_exact", "Acme Health", "PPO", 1200.0, "negotiated_dollar"),
            ("27447", "hcpcs_exact", "Beta Care", "HMO", 9876.54, "estimated_amount_fallback")]
    for key in ("tallh", "wideh", "jsonh", "jsonlh"):
        assert _core(rates, key) == want, key


def test_tall_details(rates):
    tall = {r["payer_name"]: r for r in rates if r["hospital_key"] == "tallh"}
    assert set(tall) == {"Acme Health", "Beta Care", "Gamma Plan"}
    gamma = tall["Gamma Plan"]
    # The cp1252 apostrophe is decoded; the record spanning two lines keeps its line break.
    assert gamma["plan_name"] == "Member’s Choice"
    assert gamma["procedure_description"] == "Total knee\narthroplasty, right"
    assert gamma["negotiated_amount"] is None and gamma["rate_raw"] == "50%"
    assert "percent_of_charges_noncomparable" in gamma["dq_flags"].split("|")
    assert gamma["source_row_index"] == 2
    assert "negotiated_amount_inferred_from_estimated" in tall["Beta Care"]["dq_flags"].split("|")
    acme = tall["Acme Health"]
    assert acme["gross_charge"] == 50000.0 and acme["discounted_cash"] == 40000.0
    assert acme["transparency_hospital_name"] == "Tall General Main"
    assert acme["ein"] == "111111111"
    assert acme["template_family"] == "v2"
    assert acme["currency"] == "USD" and acme["cms_match_status"] == "no_match"


def test_json_paths_and_notes(rates):
    j = {r["payer_name"]: r for r in rates if r["hospital_key"] == "jsonh"}
    assert j["Acme Health"]["source_json_path"] == "standard_charge_information[0].standard_charges[0]"
    assert "setting=inpatient" in j["Acme Health"]["rate_note"]
    jl = {r["payer_name"]: r for r in rates if r["hospital_key"] == "jsonlh"}
    # JSON-lines rows are located by their line, as a path; only CSV rows carry a row index.
    assert jl["Beta Care"]["source_json_path"] == "standard_charge_information[0].standard_charges[0]"
    assert jl["Beta Care"]["source_row_index"] is None


def test_encodings_and_layouts(spark, zone):
    enc = {r["file_id"]: r["encoding"] for r in landing.census_encodings(spark, zone).collect()}
    assert enc == {0: "cp1252", 1: "utf-8"}
    prof = {r["file_id"]: (r["header_record"], r["layout"], r["status"])
            for r in landing.profile_csv_layouts(spark, zone).collect()}
    assert prof == {0: (2, "tall", "ok"), 1: (2, "wide", "ok")}


def test_match_procedures(spark, zone):
    got = sorted((r["file_id"], r["item_ref"], r["procedure_code"], r["match_method"])
                 for r in landing.match_procedures(spark, zone).collect())
    assert got == [(0, 0, "27447", "hcpcs_exact"), (0, 1, "27447", "hcpcs_exact"), (0, 2, "27447", "hcpcs_exact"),
                   (1, 0, "27447", "hcpcs_exact"), (2, 0, "27447", "hcpcs_exact"), (3, 0, "27447", "hcpcs_exact")]
