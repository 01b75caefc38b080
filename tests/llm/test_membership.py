"""Splitting rows by keys loses none. All rows are made up."""

from pricelens.llm.membership import split_by_members, without_members


def test_rows_without_members_stay_whole(spark):
    docs = spark.createDataFrame([(k if k % 10 else None, f"t{k}", k) for k in range(200)], "doc_id long, slot string, bucket int")
    gone = spark.createDataFrame([(k,) for k in range(0, 200, 7)], "doc_id long")
    near, far = split_by_members(gone, docs, "doc_id")
    assert near.count() + far.count() == 200 and far.where("doc_id % 7 = 0").count() == 0 and near.count() < 60
    kept = without_members(gone, docs, "doc_id")
    assert kept.columns == docs.columns
    assert sorted(r.bucket for r in kept.collect()) == [k for k in range(200) if k % 10 == 0 or k % 7]
    assert without_members(gone.limit(0), docs, "doc_id").count() == 200
    assert without_members(gone, docs.limit(0), "doc_id").count() == 0
