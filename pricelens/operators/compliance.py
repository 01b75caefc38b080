"""How hospitals' price publications break the federal rules on index, file name, template and update date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import blank_to_null

#: An employer number, the hospital's name and a fixed ending.
FILE_NAME_RE = r"(?s)^[0-9]{9}_.+_standardcharges\.(?i:csv|json)\z"
#: The template that is enforced since April 2026.
CURRENT_FAMILY = "v3"


def publication_compliance(hospitals: DataFrame, manifest: DataFrame, files: DataFrame) -> DataFrame:
    """One row per hospital with the rules that it breaks, in the order in which a reader of its site meets them.

    ``manifest`` has ``hospital_key, index_status, entry_count``; ``files`` has each hospital's price file:
    ``hospital_key, file_name, family, last_updated_on``. Rules about a file concern hospitals that have one.
    """
    rows = hospitals.select("hospital_key").join(
        manifest.select("hospital_key", "index_status", "entry_count"), "hospital_key", "left").join(
        files.withColumn("last_updated_on", blank_to_null("last_updated_on")), "hospital_key", "left")
    indexed, filed = F.col("index_status").eqNullSafe("ok"), F.col("file_name").isNotNull()
    dated = F.col("last_updated_on").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.expr("try_cast(last_updated_on as date) is not null")
    rules = {
        "no_index": ~indexed,
        "no_index_entry": indexed & (F.coalesce("entry_count", F.lit(0)) == 0),
        "no_price_file": ~filed,
        "bad_file_name": filed & ~F.col("file_name").rlike(FILE_NAME_RE),
        "old_template": filed & ~F.col("family").eqNullSafe(CURRENT_FAMILY),
        "no_update_date": filed & ~F.coalesce(dated, F.lit(False)),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return rows.select("hospital_key", "file_name", "family", "last_updated_on", broken.alias("violations"))
