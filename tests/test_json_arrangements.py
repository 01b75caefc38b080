"""Price documents give the same items however their JSON is laid out in lines. All documents are made up."""

import json
import tracemalloc

import pyarrow as pa

from pricelens.operators import json_items
from pricelens.operators.json_items import json_documents

ITEMS = [{"description": f"item {k}, {{odd}} ]", "code_information": [{"code": "1"}, {"code": str(k)}], "standard_charges": [{"minimum": k}]}
         for k in range(5)]
DOCUMENT = {"version": "2.2.0", "hospital_name": "A", "standard_charge_information": ITEMS, "footer": {"n": 1}}
PLAIN = [json.dumps(i) for i in ITEMS]
HEAD = '{"version": "2.2.0", "hospital_name": "A",'
FORMS = {
    1: json.dumps(DOCUMENT),
    2: json.dumps(DOCUMENT, indent=2),
    3: "\n".join([HEAD, '"standard_charge_information": [', ",\n".join(PLAIN), "],", '"footer": {"n": 1}}']),
    4: HEAD + '\n"standard_charge_information": [' + ",\n".join(PLAIN) + '],\n"footer": {"n": 1}}',
    5: "\n".join([HEAD, '"standard_charge_information": [', ", ".join(PLAIN[:3]) + ",", ", ".join(PLAIN[3:]), "],", '"footer": {"n": 1}}']),
    6: HEAD + '\n"standard_charge_information": [{\n' + "\n}, {\n".join(t[1:-1] for t in PLAIN) + '\n}],\n"footer": {"n": 1}}',
    7: HEAD + '\n"standard_charge_information": [' + ", ".join(PLAIN) + '],\n"footer": {"n": 1}}',
    8: HEAD + '\n"standard_charge_information":\n[\n' + "\n,\n".join(PLAIN) + '\n]\n,"footer": {"n": 1}}',
    9: HEAD + '\n"standard_charge_information"\n: [' + "\n, ".join(PLAIN) + '\n], "footer": {"n": 1}}',
    10: HEAD + '"standard_charge_information": [\n' + PLAIN[0] + ",\n{\n" + "}, {".join(t[1:-1] for t in PLAIN[1:4]) + "}, {\n"
        + PLAIN[4][1:] + '], "footer": {"n": 1}}',
    11: json.dumps(DOCUMENT, indent="\t").replace(",\n", "\n,"),
}
OTHERS = {24: HEAD + '"standard_charge_information": [\n{"a": 1},\n]}',
          26: HEAD + '"standard_charge_information": [{"a": 1},,{"b": 1}]}', 27: HEAD + '"standard_charge_information": [\n]}', 20: '{"version": "3.0",\n"other": 1}', 21: "<html>\n<p>{none}</p>\n</html>", 22: "\n".join(PLAIN), 23: json.dumps(DOCUMENT)[:-9]}


def test_items_do_not_depend_on_line_breaks(spark):
    rows = [(k, n, line) for k, text in (FORMS | OTHERS).items() for n, line in enumerate(text.split("\n"))]
    items, docs = json_documents(spark.createDataFrame(rows, "file_id long, line_no long, text string"))
    found = {}
    for r in items.collect():
        found.setdefault(r.file_id, {})[r.item_ref] = json.loads(r.item_text)
    for form in FORMS:
        assert found.get(form) == dict(enumerate(ITEMS)), form
    status = {r.file_id: r for r in docs.collect()}
    assert all(status[k].doc_ok and status[k].version_raw == "2.2.0" and set(status[k].top_keys) == set(DOCUMENT) for k in FORMS)
    assert status[20].doc_ok and status[20].version_raw == "3.0" and status[20].top_keys == ["version", "other"]
    assert not any(status[k].doc_ok for k in (21, 22, 23, 24, 26)) and set(found) == set(FORMS) and status[27].doc_ok


def cut(lines):
    n = len(lines)
    batch = pa.record_batch({"file_id": pa.array([7] * n), "line_no": pa.array(range(n)), "text": lines,
                             "depth_before": pa.array([2] * n), "depth_after": pa.array([2] * n)})
    return batch, pa.Table.from_batches(json_items._cut_lines(iter([batch])))


def test_cutting_lines_takes_little_memory():
    lines = [json.dumps(ITEMS) + "," for _ in range(20_000)]
    tracemalloc.start()
    batch, pieces = cut(lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces.num_rows == 2 * len(lines) and peak < 3 * batch.nbytes


def test_lines_are_cut_alike_in_any_portions(monkeypatch):
    lines = ['{"a": "x\\\\"}, {"b": "\\",]"}', "", None, '}, {"c": "\\\\\\"}, "}', '"é,", [1, 2], {}', ","]
    whole = cut(lines)[1].to_pylist()
    assert [p["text"] for p in whole][:2] == ['{"a": "x\\\\"}', ' {"b": "\\",]"}']
    for size in (1, 5, 30):
        monkeypatch.setattr(json_items, "_CUT_BYTES", size)
        assert cut(lines)[1].to_pylist() == whole
