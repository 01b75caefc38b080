"""Build a small landing zone (roster, landed files as lines, empty download log) for tests.

All hospitals, payers and amounts here are made up for the tests.
"""

import os
from datetime import datetime

HOSPITAL_SCHEMA = ("hospital_key string, hospital_name string, state string, tier int, website_root string, "
                   "ccn string, cms_hpt_index_url string, mrf_url string, source_page_url string")
FILE_SCHEMA = ("file_id long, hospital_key string, file_path string, file_name string, byte_size long, "
               "modified_at timestamp, newline string")
LINE_SCHEMA = "file_id long, line_no long, hospital_key string, line binary"
LOG_SCHEMA = ("download_id long, hospital_key string, source_url string, downloaded_at timestamp, "
              "http_status int, content_type string, etag string, last_modified string, bytes_written long, "
              "local_path string")


def write_zone(spark, root, files, newline="LF"):
    """``files``: list of (hospital_key, file_name, content bytes). One hospital per key."""
    term = b"\r\n" if newline == "CRLF" else b"\n"
    keys = sorted({f[0] for f in files})
    hospitals = [(k, f"{k.title()} Hospital", "ST", 1, f"https://{k}.example.org", f"01{i:04d}", None, None, None)
                 for i, k in enumerate(keys)]
    file_rows, line_rows = [], []
    for fid, (key, name, content) in enumerate(files):
        lines = content.split(term)
        if lines and lines[-1] == b"":
            lines = lines[:-1]
        size = sum(len(x) + len(term) for x in lines)
        file_rows.append((fid, key, f"landing/{key}/{name}", name, size, datetime(2026, 3, 1), newline))
        line_rows += [(fid, no, key, bytearray(line)) for no, line in enumerate(lines)]
    spark.createDataFrame(hospitals, HOSPITAL_SCHEMA).write.parquet(os.path.join(root, "hospitals.parquet"))
    spark.createDataFrame(file_rows, FILE_SCHEMA).write.parquet(os.path.join(root, "mrf_files.parquet"))
    spark.createDataFrame(line_rows, LINE_SCHEMA).write.parquet(os.path.join(root, "mrf_lines.parquet"))
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(os.path.join(root, "fetch_log.parquet"))
    return root
