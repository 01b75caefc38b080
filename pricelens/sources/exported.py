"""Reading combined rate exports back from their CSV and JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.csv_records import assemble_records, number_records, split_cells
from pricelens.schemas import CANONICAL_FIELDS, conform


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The file's lines (line_no, text), read in parts. Numbers rise through the file, with gaps."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"), F.col("value").alias("text"))
    # A part has fewer lines than bytes, so the numbers that count on from its first byte never reach the next part.
    first = lines.groupBy("_start").agg(F.min("_id").alias("_first"))
    return lines.join(F.broadcast(first), "_start").select((F.col("_start") + F.col("_id") - F.col("_first")).alias("line_no"), "text")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rates of a CSV export, by column name. An empty cell is null; cells may hold line breaks.

    The file is read in parts: which lines belong to one record is found from all lines' quotes.
    """
    lines = _numbered_lines(spark, path).select(F.lit(0).cast("long").alias("file_id"), "line_no", "text")
    records = assemble_records(number_records(lines)).select("record_no", split_cells(F.col("text")).alias("cells"))
    names = records.where("record_no = 0").first()["cells"]
    return conform(records.where("record_no > 0").select(
        *[F.nullif(F.get("cells", F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(names)]))


def read_exported_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """The rates of a JSON-lines export. Blank lines and values other than objects are skipped."""
    fields = ", ".join(f"{name} {'string' if kind.typeName() == 'timestamp' else kind.simpleString()}"
                       for name, kind in CANONICAL_FIELDS)
    lines = spark.read.text(path, lineSep="\n").where(F.json_object_keys("value").isNotNull())
    return conform(lines.select(F.from_json("value", fields).alias("rate")).select("rate.*"))


def reload_exports(spark: SparkSession, csv_path: str, jsonl_path: str) -> DataFrame:
    """Both exports as one typed table, with the format that each row comes from."""
    return (read_exported_csv(spark, csv_path).select(F.lit("csv").alias("export_format"), "*")
            .unionByName(read_exported_jsonl(spark, jsonl_path).select(F.lit("jsonl").alias("export_format"), "*")))
