"""Artifact history: one record per hospital, source URL and content, kept from the download log.

A record holds the values of its latest download, ordered by (``downloaded_at``,
``download_id``). Merging two histories is "keep the later download per key", which is
associative, commutative and idempotent: a batch rebuild, an upsert of new log rows into
an old history and a replay of the same rows all give the same table. ``is_active``
marks, per hospital, the record holding the hospital's latest download overall; it is
recomputed after every merge.

The history is small (hospitals x URLs x contents), so a merge rewrites it whole; the
log rows and file hashes that feed it are the large inputs, and they are reduced by key
before they meet the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_KEY = ["hospital_key", "source_url", "content_sha256"]

HISTORY_COLUMNS = [
    "hospital_key", "source_url", "content_sha256", "downloaded_at", "etag", "last_modified",
    "bytes_written", "local_path", "artifact_address", "is_active",
]

# Stored alongside the published columns: the tie-break of the download order.
STORED_COLUMNS = HISTORY_COLUMNS + ["download_id"]

_VALUE_FIELDS = ["downloaded_at", "download_id", "etag", "last_modified", "bytes_written", "local_path",
                 "artifact_address"]


def landed_downloads(fetch_log: DataFrame, file_hashes: DataFrame) -> DataFrame:
    """Successful downloads joined to the hash and name of the file they landed.

    ``file_hashes`` has ``file_path, file_name, content_sha256``. Exact repeated log rows
    (same ``download_id``) count once.
    """
    ok = fetch_log.where(F.col("http_status") == 200).dropDuplicates(["download_id"])
    files = file_hashes.select(F.col("file_path").alias("local_path"), "file_name", "content_sha256")
    return ok.join(files, "local_path").select(
        "hospital_key", "source_url", "content_sha256", "downloaded_at", "download_id", "etag",
        "last_modified", "bytes_written", "local_path",
        F.concat(F.substring("content_sha256", 1, 16), F.lit("_"), F.col("file_name")).alias("artifact_address"))


def _latest_per_key(rows: DataFrame) -> DataFrame:
    """Collapse rows to the latest download per history key (a partial aggregate per task)."""
    latest = F.max_by(F.struct(*_VALUE_FIELDS), F.struct("downloaded_at", "download_id")).alias("v")
    return rows.groupBy(*HISTORY_KEY).agg(latest).select(*HISTORY_KEY, *[F.col(f"v.{f}").alias(f) for f in _VALUE_FIELDS])


def _mark_active(records: DataFrame) -> DataFrame:
    order = F.struct("downloaded_at", "download_id")
    newest = F.max(order).over(Window.partitionBy("hospital_key"))
    return records.withColumn("is_active", order == newest).select(*STORED_COLUMNS)


def build_history(downloads: DataFrame) -> DataFrame:
    """History from scratch over landed downloads (see ``landed_downloads``)."""
    return _mark_active(_latest_per_key(downloads))


def merge_history(history: DataFrame | None, downloads: DataFrame) -> DataFrame:
    """Upsert new landed downloads into a stored history: a key's record is replaced when a
    later download arrives, new keys are added, and the active flags are recomputed."""
    new = _latest_per_key(downloads)
    if history is None:
        return _mark_active(new)
    old = history.select(*HISTORY_KEY, *_VALUE_FIELDS)
    return _mark_active(_latest_per_key(old.unionByName(new)))


def published(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS)


_LATEST_SQL = """
WITH ok AS (
  SELECT DISTINCT l.download_id, l.hospital_key, l.source_url, l.downloaded_at, l.etag, l.last_modified,
         l.bytes_written, l.local_path, f.file_id, f.file_name
  FROM fetch_log l JOIN mrf_files f ON f.file_path = l.local_path
  WHERE l.http_status = 200
), hashed AS (
  SELECT ok.*, h.content_sha256 FROM ok JOIN ({hashes}) h USING (file_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_key, source_url, content_sha256
                               ORDER BY downloaded_at DESC, download_id DESC) AS rk
  FROM hashed
)
SELECT hospital_key, source_url, content_sha256, downloaded_at, etag, last_modified, bytes_written, local_path,
       substr(content_sha256, 1, 16) || '_' || file_name AS artifact_address,
       (downloaded_at, download_id) = max((downloaded_at, download_id)) OVER (PARTITION BY hospital_key) AS is_active
FROM ranked WHERE rk = 1
"""

# SHA-256 of every landed file: its lines in order, each followed by the file's terminator.
FILE_HASHES_SQL = """
SELECT f.file_id,
       sha256(unhex(coalesce(string_agg(hex(l.line) || CASE WHEN f.newline = 'CRLF' THEN '0D0A' ELSE '0A' END, ''
                                        ORDER BY l.line_no), ''))) AS content_sha256
FROM mrf_files f LEFT JOIN (SELECT DISTINCT file_id, line_no, line FROM mrf_lines) l USING (file_id)
GROUP BY f.file_id
"""

ARTIFACT_HISTORY_SQL = _LATEST_SQL.format(hashes=FILE_HASHES_SQL)
