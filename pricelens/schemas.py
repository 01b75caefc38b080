"""Declared schemas shared by every job."""

from pyspark.sql import types as T

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

# The 54 columns of the canonical rate table, in their fixed export order.
CANONICAL_FIELDS = [
    ("hospital_key", S), ("hospital_name", S), ("state", S), ("ccn", S), ("ein", S),
    ("npi_type_2", S), ("transparency_hospital_name", S), ("transparency_address", S),
    ("procedure_code", S), ("procedure_code_type", S), ("procedure_description", S),
    ("match_method", S),
    ("payer_name", S), ("payer_name_normalized", S), ("plan_name", S), ("rate_type", S),
    ("negotiated_amount", D), ("currency", S), ("rate_raw", S), ("negotiated_value_source", S),
    ("charge_methodology", S), ("rate_note", S),
    ("gross_charge", D), ("discounted_cash", D), ("deidentified_min", D), ("deidentified_max", D),
    ("implant_manufacturer", S), ("implant_product", S), ("implant_code", S), ("implant_rate", D),
    ("cms_ccn", S), ("cms_provider_name", S), ("cms_city", S), ("cms_state", S), ("cms_zip5", S),
    ("cms_drg_cd", S), ("cms_tot_dschrgs", D), ("cms_avg_mdcr_pymt_amt", D),
    ("cms_avg_submtd_cvrd_chrg", D), ("commercial_to_medicare_ratio", D),
    ("cms_match_status", S), ("cms_match_confidence", S), ("entity_resolution_method", S),
    ("source_file_url", S), ("source_file_name", S), ("source_row_index", L),
    ("source_json_path", S), ("parser_strategy", S), ("template_version_raw", S),
    ("template_family", S), ("extractor_version", S), ("dq_flags", S), ("extracted_at", TS),
    ("cms_snapshot_hash", S),
]

CANONICAL_COLUMNS = [name for name, _ in CANONICAL_FIELDS]

CANONICAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CANONICAL_FIELDS])

# Medicare columns stamped onto a rate by the benchmark join.
CMS_COLUMNS = [
    "cms_ccn", "cms_provider_name", "cms_city", "cms_state", "cms_zip5", "cms_drg_cd",
    "cms_tot_dschrgs", "cms_avg_mdcr_pymt_amt", "cms_avg_submtd_cvrd_chrg",
]

# Columns of the dashboard's short CSV export.
KEY_EXPORT_COLUMNS = [
    "hospital_name", "state", "payer_name", "plan_name", "negotiated_amount",
    "charge_methodology", "cms_avg_mdcr_pymt_amt", "commercial_to_medicare_ratio",
    "cms_match_status", "dq_flags", "procedure_code", "parser_strategy",
]


CANONICAL_DDL = ", ".join(f"{name} {kind.simpleString()}" for name, kind in CANONICAL_FIELDS)


def conform(df):
    """Project a DataFrame onto the canonical columns, in order and with their types."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(*[
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in CANONICAL_FIELDS
    ])
