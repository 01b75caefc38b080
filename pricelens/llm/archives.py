"""Web archive records, and an audit that finds where two copies of an archive differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.running_sums import spread
from pricelens.llm.storage import stored

#: Records in an archive file, about.
RECORDS_PER_FILE = 1000
#: About how many parts make one range of the next level of a tree, as a number of bits.
FAN_OUT_BITS = 3


def archive_records(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) as WARC 1.1 resource records: file_no, offset, record (binary).

    Nulls count as empty. Records stand in their file in order of page_id without gaps.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    name = F.sha2(F.coalesce(F.col("page_id").cast("string"), F.lit("")).cast("binary"), 256)
    identity = F.concat_ws("-", *(F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), identity,
                    F.lit(">\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"))
    files = pages.count() // RECORDS_PER_FILE + 1
    rows = pages.select("page_id", F.floor(spread("page_id", "url") * files).alias("file_no"),
                        F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary")).alias("record"))
    before = Window.partitionBy("file_no").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file_no", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)).alias("offset"), "record")


def _leaves(records: DataFrame) -> DataFrame:
    """Each record's name, place and digest; repeated rows count once, null records as empty.

    A record is named by its WARC-Record-ID, or by its offset if it has none. Later records with the
    same ID get a number.
    """
    record = F.coalesce("record", F.lit("").cast("binary"))
    head = F.decode(F.substring(record, 1, 2000), "ISO-8859-1")
    identity = F.regexp_extract(head, r"(?s)^WARC/.*?\r\nWARC-Record-ID: *(\S+)\r\n", 1)
    rows = records.select("file_no", F.col("offset").alias("place"), F.coalesce(F.nullif(identity, F.lit("")), F.col("offset").cast("string"), F.lit(
        "")).alias("name"), F.concat_ws("/", F.length(record), F.sha2(record, 256)).alias("digest")).distinct()
    again = F.row_number().over(Window.partitionBy("file_no", "name").orderBy("place", "digest"))
    return stored(rows.withColumn("name", F.when(again == 1, F.col("name")).otherwise(F.concat_ws("#", "name", again))))


def _with_range(parts: DataFrame, bits: int | None) -> DataFrame:
    """Add `up`, the range that each part belongs to: it ends with the next part whose name's hash ends in so many zero bits.

    Such ranges fall into place again behind a record that is longer, shorter or gone. Without `bits`, a file is one range.
    """
    if bits is None:
        return parts.withColumn("up", F.lit(""))
    ends = F.when(F.xxhash64("name").bitwiseAND(F.lit((1 << bits) - 1)) == 0, F.col("name"))
    onwards = Window.partitionBy("file_no").orderBy("place", "name").rowsBetween(0, Window.unboundedFollowing)
    return parts.withColumn("up", F.coalesce(F.first(ends, ignorenulls=True).over(onwards), F.lit("")))


def _level(parts: DataFrame) -> DataFrame:
    """One level of the trees: each range hashes the names and digests of its parts in order."""
    listed = F.transform(F.array_sort(F.collect_list(F.struct("place", "name", "digest"))), lambda x: F.concat_ws(":", x["name"], x["digest"]))
    return parts.groupBy("file_no", F.col("up").alias("name")).agg(
        F.max("place").alias("place"), F.sha2(F.array_join(listed, ","), 256).alias("digest"))


def audit_copies(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Find records that differ between two copies of an archive.

    Both have file_no, offset and record (binary); other columns are ignored. Returns file_no,
    offset (in the original, or in the copy for extra records), problem (`changed`, `missing` or `extra` in the copy),
    original_digest, copy_digest; equal copies, or empty ones, give no rows. A record that only stands elsewhere is no problem.

    Each file gets a hash tree over ranges of records in order of their offsets. The roots of the two copies are
    compared first, and only the parts of ranges that differ are compared at the next level down.
    """
    sides = [_leaves(t) for t in (original, copy)]
    most = max(t.groupBy("file_no").count().agg(F.max("count")).first()[0] or 0 for t in sides)
    steps: list[int | None] = [*range(FAN_OUT_BITS, most.bit_length(), FAN_OUT_BITS), None]
    levels = []
    for bits in steps:
        levels.append([stored(_with_range(t, bits)) for t in sides])
        sides = [_level(t) for t in levels[-1]]
    levels.append([stored(t) for t in sides])
    open_ranges = None
    for a, b in reversed(levels):
        if open_ranges is not None:
            a, b = (t.join(open_ranges, ["file_no", "up"], "left_semi") for t in (a, b))
        a, b = (t.select("file_no", "name", F.col("place").alias(f"{k}_place"), F.col("digest").alias(k)) for t, k in ((a, "a"), (b, "b")))
        differ = stored(a.join(b, ["file_no", "name"], "full").where(~F.col("a").eqNullSafe(F.col("b"))))
        open_ranges = differ.select("file_no", F.col("name").alias("up"))
    found = differ.select("file_no", F.coalesce("a_place", "b_place").alias("offset"), "name", "a", "b")
    # A record whose damage hit its ID has two names at one offset.
    side = F.when(F.col("b").isNull(), 1).when(F.col("a").isNull(), 2).otherwise(0)
    nth = F.row_number().over(Window.partitionBy("file_no", "offset", side).orderBy("name"))
    found = found.select("*", nth.alias("nth"), (side == 0).alias("named")).groupBy("file_no", "offset", "nth", "named").agg(
        F.max("a").alias("a"), F.max("b").alias("b"))
    problem = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return found.select("file_no", "offset", problem.alias("problem"), F.substring_index("a", "/", -1).alias("original_digest"),
                        F.substring_index("b", "/", -1).alias("copy_digest"))
