"""The archive audit on copies whose damage the test makes up."""

from pricelens.llm.archives import archive_records, audit_copies


def placed(spark, records):
    """Records of one file behind each other, with a column that the audit ignores."""
    rows, at = [], 0
    for record in records:
        rows.append((0, at, record, "x"))
        at += len(record or b"")
    return spark.createDataFrame(rows, "file_no long, offset long, record binary, name string")


def problems(original, copy):
    return {(r.offset, r.problem) for r in audit_copies(original, copy).collect()}


def test_only_damaged_records_are_found(spark):
    pages = spark.createDataFrame([(k, f"https://example.org/{k}", f"<p>{k}</p>" * (k % 9)) for k in range(200)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    records = [bytes(r.record) for r in archive_records(pages).orderBy("offset").collect()]
    at = [sum(map(len, records[:k])) for k in range(len(records))]
    original = placed(spark, records)
    assert problems(original, placed(spark, records)) == set()
    longer = [r + b"!" if k == 40 else r for k, r in enumerate(records)]
    assert problems(original, placed(spark, longer)) == {(at[40], "changed")}
    worse = [r for k, r in enumerate(longer) if k not in (7, 120)]
    found = {(at[40], "changed"), (at[7], "missing"), (at[120], "missing")}
    assert problems(original, placed(spark, worse)) == found
    assert {p for _, p in problems(placed(spark, worse), original)} == {"changed", "extra"}


def test_empty_and_null_archives(spark):
    some, none = placed(spark, [b"no header", None]), placed(spark, [])
    assert problems(none, none) == set() and problems(some, some) == set()
    assert problems(some, none) == {(0, "missing"), (9, "missing")} and problems(none, some) == {(0, "extra"), (9, "extra")}
