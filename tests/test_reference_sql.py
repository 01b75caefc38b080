"""Queries that have a reference statement agree with it (DuckDB over the same tables)."""

import pytest

from pricelens.operators import artifacts, benchmarks as bm_ops, dashboard as dash_ops, discovery as disc_ops
from pricelens.operators import export_stats, ratio_stats, refresh as refresh_ops
from pricelens.plans import benchmarks, dashboard, discovery, landing, refresh
from compare import duckdb_rows, same_rows, spark_rows
from pricelens.sinks import exports
from pricelens.sources import landed

CASES = [
    (dashboard.hospital_ratio_summary, ratio_stats.HOSPITAL_RATIO_SUMMARY_SQL),
    (dashboard.ratio_box_stats, ratio_stats.RATIO_BOX_STATS_SQL),
    (dashboard.ratio_histogram, ratio_stats.RATIO_HISTOGRAM_SQL),
    (dashboard.payer_stats, ratio_stats.PAYER_STATS_SQL),
    (dashboard.top_payers, ratio_stats.TOP_PAYERS_SQL),
    (dashboard.payer_comparison, ratio_stats.PAYER_COMPARISON_SQL),
    (dashboard.ratio_eligibility, ratio_stats.RATIO_ELIGIBILITY_SQL),
    (dashboard.ratio_distribution, ratio_stats.RATIO_DISTRIBUTION_SQL),
    (dashboard.payer_group_summary, ratio_stats.PAYER_GROUP_SUMMARY_SQL),
    (dashboard.methodology_summary, ratio_stats.METHODOLOGY_SUMMARY_SQL),
    (dashboard.hospital_payer_profile, ratio_stats.HOSPITAL_PAYER_PROFILE_SQL),
    (dashboard.outlier_audit, ratio_stats.OUTLIER_AUDIT_SQL),
    (dashboard.overview_kpis, ratio_stats.OVERVIEW_KPIS_SQL),
    (dashboard.rate_vs_benchmark, ratio_stats.RATE_VS_BENCHMARK_SQL),
    (dashboard.load_dashboard_rates, dash_ops.DASHBOARD_RATES_SQL),
    (dashboard.ratio_view, dash_ops.RATIO_VIEW_SQL),
    (dashboard.dimension_filter, dash_ops.DIMENSION_FILTER_SQL),
    (dashboard.facet_values, export_stats.FACET_VALUES_SQL),
    (dashboard.rows_by_hospital, export_stats.ROWS_BY_HOSPITAL_SQL),
    (dashboard.match_status_counts, export_stats.MATCH_STATUS_COUNTS_SQL),
    (dashboard.null_rates, export_stats.NULL_RATES_SQL),
    (dashboard.strategy_counts, export_stats.STRATEGY_COUNTS_SQL),
    (dashboard.dq_token_counts, export_stats.DQ_TOKEN_COUNTS_SQL),
    (dashboard.rates_by_layout, export_stats.RATES_BY_LAYOUT_SQL),
    (dashboard.clean_payer_names, export_stats.CLEAN_PAYER_NAMES_SQL),
    (dashboard.export_rates_csv, exports.EXPORT_RATES_CSV_SQL),
    (dashboard.export_rates_jsonl, exports.EXPORT_RATES_JSONL_SQL),
    (dashboard.filtered_export, exports.FILTERED_EXPORT_SQL),
    (benchmarks.load_benchmarks, bm_ops.LOAD_BENCHMARKS_SQL),
    (benchmarks.build_provider_benchmarks, bm_ops.BUILD_PROVIDER_BENCHMARKS_SQL),
    (benchmarks.benchmark_drg_summary, bm_ops.BENCHMARK_DRG_SUMMARY_SQL),
    (benchmarks.rebenchmark_rates, bm_ops.REBENCHMARK_RATES_SQL),
    (benchmarks.dataset_dq_flags, bm_ops.DATASET_DQ_FLAGS_SQL),
    (discovery.validate_roster, disc_ops.VALIDATE_ROSTER_SQL),
    (discovery.parse_index_entries, disc_ops.PARSE_INDEX_ENTRIES_SQL),
    (discovery.discover_sources, disc_ops.DISCOVER_SOURCES_SQL),
    (discovery.plan_fetches, disc_ops.PLAN_FETCHES_SQL),
    (landing.catalog_artifacts, landed.CATALOG_ARTIFACTS_SQL),
    (landing.select_artifacts, landed.SELECT_ARTIFACTS_SQL),
    (landing.census_encodings, landed.CENSUS_ENCODINGS_SQL),
    (refresh.artifact_history, artifacts.ARTIFACT_HISTORY_SQL),
    (refresh.plan_incremental_extract, refresh_ops.PLAN_INCREMENTAL_EXTRACT_SQL),
    (refresh.source_coverage, refresh.SOURCE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, which):
    import os

    folder = os.path.join(data_root, which)
    cols, got = spark_rows(job(spark, folder))
    ocols, want = duckdb_rows(folder, sql)
    assert cols == ocols
    ok, extra, missing = same_rows(got, want)
    assert ok, f"extra {list(extra)[:3]} missing {list(missing)[:3]}"
