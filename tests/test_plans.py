"""Physical plans: pushed-down scans, broadcast benchmarks, and Python only where files are hashed."""

from pricelens.plans import benchmarks, dashboard
from pricelens.plans.landing import Landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_scan_prunes_and_pushes_filters(spark, sf001):
    plan = _plan(dashboard.hospital_ratio_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(commercial_to_medicare_ratio), LessThanOrEqual(commercial_to_medicare_ratio,10.0)" \
        in plan
    assert "ReadSchema: struct<hospital_name:string,commercial_to_medicare_ratio:double>" in plan


def test_benchmarks_are_broadcast(spark, sf001):
    plan = _plan(benchmarks.dataset_dq_flags(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_extraction_runs_without_python(spark, sf001):
    land = Landing(spark, sf001, only_selected=True)
    for df in (land.canonical(), land.csv_records, land.json_parts[0]):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_file_hashing_is_the_python_step(spark, sf001):
    from pricelens.sources import landed
    from pricelens.sources.tables import read_table

    files, lines = read_table(spark, sf001, "mrf_files"), read_table(spark, sf001, "mrf_lines")
    plan = _plan(landed.catalog_artifacts(files, lines))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
