"""Landed price files: catalogue, content hashes, encodings, decoding and artifact selection.

A landed file is the rows of ``mrf_lines`` with its ``file_id``: one row per physical
line, raw bytes, without the terminator named in ``mrf_files.newline``.

Per-file facts that are associative (line counts, encoding checks, first line) are
grouped aggregations with map-side combining. The SHA-256 of a file is inherently
sequential, so lines are hash-partitioned by file, sorted by line number inside each
partition and streamed through ``hashlib`` in Arrow batches: memory stays bounded by
one batch, whatever the file size.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.cleaning import ein_from_file_name

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

# Re-encoded copies that extraction ranks last.
REENCODED_MARKERS = ["_latin1_to_utf8", "_latin-1_to_utf8"]

# Bytes that Windows-1252 leaves undefined; a file holding one of them can only be Latin-1.
CP1252_UNDEFINED = [0x81, 0x8D, 0x8F, 0x90, 0x9D]

# Windows-1252 differs from Latin-1 only in 0x80-0x9F; the characters it uses there come
# from Python's own codec table.
CP1252_FROM = "".join(chr(b) for b in range(0x80, 0xA0) if b not in CP1252_UNDEFINED)
CP1252_TO = "".join(bytes([b]).decode("cp1252") for b in range(0x80, 0xA0) if b not in CP1252_UNDEFINED)

_NEWLINE_BYTES = {"LF": b"\n", "CRLF": b"\r\n"}


def file_format(name: Column) -> Column:
    """``csv``, ``json`` or ``jsonl`` from the extension (any case), else null."""
    ext = F.lower(F.regexp_extract(name, r"\.([A-Za-z0-9]+)$", 1))
    return F.when(ext.isin("csv", "json", "jsonl"), ext)


def is_standard_charges(name: Column, size: Column) -> Column:
    """Name holds ``_standardcharges``, ends .csv/.json/.jsonl, no leading underscore, non-empty."""
    return (name.contains("_standardcharges") & file_format(name).isNotNull() & ~name.startswith("_")
            & (size > 0))


def newline_bytes(newline: Column) -> Column:
    return F.when(newline == "CRLF", F.unhex(F.lit("0D0A"))).otherwise(F.unhex(F.lit("0A")))


def content_hashes(mrf_files: DataFrame, mrf_lines: DataFrame) -> DataFrame:
    """``file_id, content_sha256`` for every file; a file without lines hashes empty content."""
    spark = mrf_files.sparkSession
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_schema = "file_id long, content_sha256 string"

    # Defined here so that executors receive the function itself and need no copy of
    # this package on their path.
    def hash_sorted_batches(batches):
        """Stream (file_id, line_no, line, term) rows sorted by file and line into SHA-256s."""
        import hashlib as _hashlib

        import pyarrow as _pa

        arrow_schema = _pa.schema([("file_id", _pa.int64()), ("content_sha256", _pa.string())])
        current, digest, last_line = None, None, None
        out_ids, out_sha = [], []
        for batch in batches:
            cols = [batch.column(n).to_pylist() for n in ("file_id", "line_no", "line", "term")]
            for fid, no, line, term in zip(*cols):
                if fid != current:
                    if current is not None:
                        out_ids.append(current)
                        out_sha.append(digest.hexdigest())
                    current, digest, last_line = fid, _hashlib.sha256(), None
                if no == last_line:
                    continue
                last_line = no
                digest.update(line or b"")
                digest.update(term or b"")
            if len(out_ids) >= 1024:
                yield _pa.RecordBatch.from_pydict({"file_id": out_ids, "content_sha256": out_sha}, schema=arrow_schema)
                out_ids, out_sha = [], []
        if current is not None:
            out_ids.append(current)
            out_sha.append(digest.hexdigest())
        if out_ids:
            yield _pa.RecordBatch.from_pydict({"file_id": out_ids, "content_sha256": out_sha}, schema=arrow_schema)

    terms = mrf_files.select("file_id", newline_bytes(F.col("newline")).alias("term"))
    lines = mrf_lines.select("file_id", "line_no", "line").join(terms, "file_id")
    hashed = (lines.repartition(nparts, "file_id").sortWithinPartitions("file_id", "line_no")
              .mapInArrow(hash_sorted_batches, out_schema))
    return mrf_files.select("file_id").join(hashed, "file_id", "left").select(
        "file_id", F.coalesce("content_sha256", F.lit(EMPTY_SHA256)).alias("content_sha256"))


def line_counts(mrf_lines: DataFrame) -> DataFrame:
    return mrf_lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("line_count"))


def catalog_artifacts(mrf_files: DataFrame, mrf_lines: DataFrame) -> DataFrame:
    """One row per landed file: standard-charge test, format, content hash, EIN, address, lines."""
    hashes = content_hashes(mrf_files, mrf_lines)
    counts = line_counts(mrf_lines)
    name = F.col("file_name")
    base = mrf_files.select(
        "file_id", "hospital_key", "file_name",
        is_standard_charges(name, F.col("byte_size")).alias("is_standard_charges"),
        file_format(name).alias("format"), ein_from_file_name(name).alias("ein"))
    out = base.join(hashes, "file_id", "left").join(counts, "file_id", "left")
    return out.select(
        "file_id", "hospital_key", "file_name", "is_standard_charges", "format", "content_sha256", "ein",
        F.concat(F.substring("content_sha256", 1, 16), F.lit("_"), name).alias("artifact_address"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))


def select_artifacts(mrf_files: DataFrame) -> DataFrame:
    """The one standard-charge file per hospital that extraction reads.

    Originals before re-encoded copies, newest first, then by path; ranked inside
    each hospital's small candidate list with a window.
    """
    name = F.col("file_name")
    cands = mrf_files.where(is_standard_charges(name, F.col("byte_size")))
    penalty = F.when(name.contains(REENCODED_MARKERS[0]) | name.contains(REENCODED_MARKERS[1]), 1).otherwise(0)
    w = Window.partitionBy("hospital_key").orderBy(penalty, F.desc("modified_at"), F.asc("file_path"))
    ranked = cands.withColumn("_rk", F.row_number().over(w)).withColumn(
        "candidate_count", F.count(F.lit(1)).over(Window.partitionBy("hospital_key")).cast("int"))
    return ranked.where(F.col("_rk") == 1).select("hospital_key", "file_id", "file_name", "candidate_count")


def census_encodings(mrf_files: DataFrame, mrf_lines: DataFrame) -> DataFrame:
    """Text encoding of each CSV file from every byte: utf-8 (optional BOM), else cp1252, else latin-1."""
    csv_files = mrf_files.where(F.lower("file_name").endswith(".csv")).select("file_id", "hospital_key")
    line = F.col("line")
    latin = F.decode(line, "ISO-8859-1")
    undefined = "[" + "".join(chr(b) for b in CP1252_UNDEFINED) + "]"
    per_file = mrf_lines.join(csv_files, ["file_id", "hospital_key"], "left_semi").groupBy("file_id").agg(
        F.bool_and(F.is_valid_utf8(line.cast("string"))).alias("utf8"),
        F.bool_or(latin.rlike(undefined)).alias("undefined"),
        F.bool_or((F.col("line_no") == 0) & (F.hex(F.substring(line, 1, 3)) == "EFBBBF")).alias("bom"))
    j = csv_files.join(per_file, "file_id", "left")
    enc = (F.when(F.col("utf8").isNull() | F.col("utf8"), F.lit("utf-8"))
           .when(F.col("undefined"), F.lit("latin-1")).otherwise(F.lit("cp1252")))
    return j.select("file_id", "hospital_key", enc.alias("encoding"),
                    (F.coalesce(F.col("utf8"), F.lit(True)) & F.coalesce(F.col("bom"), F.lit(False))).alias("has_bom"))


def decode_lines(lines: DataFrame, encodings: DataFrame) -> DataFrame:
    """Decode raw lines to text with their file's encoding; a leading byte-order mark is dropped."""
    j = lines.join(encodings.select("file_id", "encoding"), "file_id")
    raw = F.col("line")
    latin = F.decode(raw, "ISO-8859-1")
    as_utf8 = raw.cast("string")
    text = (F.when(F.col("encoding") == "utf-8", F.when(F.is_valid_utf8(as_utf8), as_utf8)
                   .otherwise(F.make_valid_utf8(as_utf8)))
            .when(F.col("encoding") == "cp1252", F.translate(latin, CP1252_FROM, CP1252_TO))
            .otherwise(latin))
    text = F.when((F.col("line_no") == 0) & text.startswith("﻿"), F.substr(text, F.lit(2))).otherwise(text)
    return j.withColumn("text", text).drop("line")


# Reference statements over the landing tables.
STANDARD_FILES_SQL = """
SELECT * FROM mrf_files
WHERE contains(file_name, '_standardcharges') AND regexp_matches(lower(file_name), '\\.(csv|json|jsonl)$')
  AND NOT starts_with(file_name, '_') AND byte_size > 0
"""

SELECT_ARTIFACTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY hospital_key
    ORDER BY CASE WHEN contains(file_name, '_latin1_to_utf8') OR contains(file_name, '_latin-1_to_utf8') THEN 1 ELSE 0 END,
             modified_at DESC, file_path) AS rk,
    CAST(count(*) OVER (PARTITION BY hospital_key) AS INTEGER) AS candidate_count
  FROM ({STANDARD_FILES_SQL}) s
)
SELECT hospital_key, file_id, file_name, candidate_count FROM ranked WHERE rk = 1
"""

CATALOG_ARTIFACTS_SQL = """
WITH h AS (
  SELECT f.file_id,
         sha256(unhex(coalesce(string_agg(hex(l.line) || CASE WHEN f.newline = 'CRLF' THEN '0D0A' ELSE '0A' END, ''
                                          ORDER BY l.line_no), ''))) AS content_sha256,
         count(l.line_no) AS line_count
  FROM mrf_files f LEFT JOIN (SELECT DISTINCT file_id, line_no, line FROM mrf_lines) l USING (file_id)
  GROUP BY f.file_id
)
SELECT f.file_id, f.hospital_key, f.file_name,
       contains(f.file_name, '_standardcharges') AND regexp_matches(lower(f.file_name), '\\.(csv|json|jsonl)$')
         AND NOT starts_with(f.file_name, '_') AND f.byte_size > 0 AS is_standard_charges,
       CASE WHEN lower(regexp_extract(f.file_name, '\\.([A-Za-z0-9]+)$', 1)) IN ('csv', 'json', 'jsonl')
            THEN lower(regexp_extract(f.file_name, '\\.([A-Za-z0-9]+)$', 1)) END AS format,
       h.content_sha256,
       CASE WHEN regexp_matches(f.file_name, '^[0-9]{9}') THEN substr(f.file_name, 1, 9) END AS ein,
       substr(h.content_sha256, 1, 16) || '_' || f.file_name AS artifact_address,
       h.line_count
FROM mrf_files f JOIN h USING (file_id)
"""

# Encoding census: decoding invalid UTF-8 bytes fails; undefined cp1252 bytes are matched
# on byte boundaries of the hex text.
CENSUS_ENCODINGS_SQL = """
WITH csv AS (SELECT file_id, hospital_key FROM mrf_files WHERE ends_with(lower(file_name), '.csv')),
per_file AS (
  SELECT l.file_id,
         bool_and(try(decode(l.line)) IS NOT NULL) AS utf8,
         bool_or(regexp_matches(hex(l.line), '^(..)*?(81|8D|8F|90|9D)')) AS undefined,
         bool_or(l.line_no = 0 AND starts_with(hex(l.line), 'EFBBBF')) AS bom
  FROM mrf_lines l JOIN csv USING (file_id)
  GROUP BY l.file_id
)
SELECT c.file_id, c.hospital_key,
       CASE WHEN p.utf8 IS NULL OR p.utf8 THEN 'utf-8' WHEN p.undefined THEN 'latin-1' ELSE 'cp1252' END AS encoding,
       coalesce(p.utf8, true) AND coalesce(p.bom, false) AS has_bom
FROM csv c LEFT JOIN per_file p USING (file_id)
"""
