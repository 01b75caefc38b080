"""Matching CSV records with the procedure scope."""

from pricelens.operators.rates import csv_items


def test_records_are_split_once(spark, capsys):
    records = spark.createDataFrame([(1, 0, "code,type,text"), (1, 1, "27447,CPT,Knee"), (1, 2, "1,CPT,27447")], "file_id long, record_no long, text string")
    headers = spark.createDataFrame([(1, 0, "tall")], "file_id long, header_record long, layout string")
    layout = spark.createDataFrame([(1, [(0, 1)], 2)], "file_id long, code_slots array<struct<code_pos: int, type_pos: int>>, desc_pos int")
    items = csv_items(records, headers, layout)
    capsys.readouterr()
    items.explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
    assert [(r.item_ref, r.procedure_code, r.match_method, r.procedure_description) for r in items.collect()] == [(0, "27447", "hcpcs_exact", "Knee")]
