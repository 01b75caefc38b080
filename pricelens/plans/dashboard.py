"""Dashboard and export jobs over a folder's combined rate export (``rate_exports``).

Each job takes a session and the folder holding the tables and returns a DataFrame.
Jobs with a write step write into a fresh folder under the session's output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import dashboard as dash
from pricelens.operators import export_stats as stats
from pricelens.operators import price_comparison
from pricelens.operators import ratio_stats as ratios
from pricelens.session import new_output_dir
from pricelens.sinks import exports
from pricelens.sources.tables import read_table


def rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_exports")


def dashboard_rates(spark: SparkSession, folder: str) -> DataFrame:
    return dash.load_dashboard_rates(rates(spark, folder))


def load_dashboard_rates(spark, folder):
    return dashboard_rates(spark, folder)


def ratio_view(spark, folder, cap=dash.DEFAULT_RATIO_CAP):
    return dash.ratio_view(dashboard_rates(spark, folder), cap)


def dimension_filter(spark, folder, hospitals=None, states=None, statuses=None):
    return dash.dimension_filter(dashboard_rates(spark, folder), hospitals, states, statuses)


def methodology_filter(spark, folder, methods=None):
    return dash.methodology_filter(dashboard_rates(spark, folder), methods)


def payer_search(spark, folder, pattern=None):
    return dash.payer_search(dashboard_rates(spark, folder), pattern)


def dq_flag_filter(spark, folder, flags=None):
    return dash.dq_flag_filter(dashboard_rates(spark, folder), flags)


def hospital_ratio_summary(spark, folder):
    return ratios.hospital_ratio_summary(dashboard_rates(spark, folder))


def ratio_box_stats(spark, folder):
    return ratios.ratio_box_stats(dashboard_rates(spark, folder))


def ratio_histogram(spark, folder):
    return ratios.ratio_histogram(dashboard_rates(spark, folder))


def payer_stats(spark, folder):
    return ratios.payer_stats(dashboard_rates(spark, folder))


def top_payers(spark, folder):
    return ratios.top_payers(dashboard_rates(spark, folder))


def payer_comparison(spark, folder):
    return ratios.payer_comparison(dashboard_rates(spark, folder))


def payer_head_to_head(spark, folder):
    return price_comparison.payer_head_to_head(dashboard_rates(spark, folder))


def ratio_eligibility(spark, folder):
    return ratios.ratio_eligibility(dashboard_rates(spark, folder))


def ratio_distribution(spark, folder):
    return ratios.ratio_distribution(dashboard_rates(spark, folder))


def payer_group_summary(spark, folder):
    return ratios.payer_group_summary(dashboard_rates(spark, folder), read_table(spark, folder, "payer_group_rules"))


def methodology_summary(spark, folder):
    return ratios.methodology_summary(dashboard_rates(spark, folder))


def hospital_payer_profile(spark, folder):
    return ratios.hospital_payer_profile(dashboard_rates(spark, folder))


def outlier_audit(spark, folder):
    return ratios.outlier_audit(dashboard_rates(spark, folder))


def overview_kpis(spark, folder):
    return ratios.overview_kpis(dashboard_rates(spark, folder))


def rate_vs_benchmark(spark, folder):
    return ratios.rate_vs_benchmark(dashboard_rates(spark, folder))


def facet_values(spark, folder):
    return stats.facet_values(dashboard_rates(spark, folder))


def rows_by_hospital(spark, folder):
    return stats.rows_by_hospital(rates(spark, folder))


def match_status_counts(spark, folder):
    return stats.match_status_counts(rates(spark, folder))


def null_rates(spark, folder):
    return stats.null_rates(rates(spark, folder))


def strategy_counts(spark, folder):
    return stats.strategy_counts(rates(spark, folder))


def dq_token_counts(spark, folder):
    return stats.dq_token_counts(rates(spark, folder))


def rates_by_layout(spark, folder):
    return stats.rates_by_layout(rates(spark, folder))


def clean_payer_names(spark, folder):
    return stats.clean_payer_names(rates(spark, folder))


def qa_summary(spark, folder, out_dir=None, run_ts=None):
    """The QA document of the export, written as one JSON file."""
    doc = stats.qa_summary(rates(spark, folder), run_ts).persist()
    exports.write_document(doc, out_dir or new_output_dir(spark, "qa_summary"), "qa_summary.json")
    return doc


def export_metadata(spark, folder, with_jsonl=False, out_dir=None, run_ts=None):
    """The export's metadata document, written as one JSON file."""
    doc = stats.export_metadata(rates(spark, folder), exports.export_sort_struct(), with_jsonl, run_ts).persist()
    exports.write_document(doc, out_dir or new_output_dir(spark, "export_metadata"), "export_metadata.json")
    return doc


def export_rates_csv(spark, folder, out_dir=None):
    return exports.export_rates_csv(rates(spark, folder), out_dir or new_output_dir(spark, "export"))


def export_rates_jsonl(spark, folder, out_dir=None):
    """The export as JSON lines, in the same folder as its CSV."""
    out_dir = out_dir or new_output_dir(spark, "export")
    exports.export_rates_csv(rates(spark, folder), out_dir).unpersist()
    return exports.export_rates_jsonl(rates(spark, folder), out_dir)


def filtered_export(spark, folder, hospitals=None, states=None, statuses=None, methods=None, pattern=None,
                    flags=None, all_columns=False, out_dir=None):
    """The dashboard's filtered rows as one CSV; a filter whose parameter is not given is off."""
    d = dashboard_rates(spark, folder)
    if hospitals is not None or states is not None or statuses is not None:
        d = dash.dimension_filter(
            d, hospitals, states, statuses) if None not in (hospitals, states, statuses) else _partial_dimension(
            d, hospitals, states, statuses)
    d = dash.payer_search(dash.methodology_filter(d, methods), pattern)
    d = dash.dq_flag_filter(d, flags)
    return exports.filtered_export(d, out_dir or new_output_dir(spark, "filtered_export"), all_columns)


def _partial_dimension(d, hospitals, states, statuses):
    from pyspark.sql import functions as F

    for col, values in (("hospital_name", hospitals), ("state", states), ("cms_match_status", statuses)):
        if values is not None:
            d = d.where(F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
    return d
