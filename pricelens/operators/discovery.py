"""Roster validation and selection, index parsing, source discovery and fetch planning.

An index body (one ``cms-hpt.txt`` fetch) is a single small text value, so it is cut
into blocks and key/value pairs with higher-order array functions inside its row.
Everything per hospital is an aggregation over bounded per-hospital rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import blank_to_null, normalize_ccn, strip

ROSTER_TEXT = ["hospital_key", "hospital_name", "state", "website_root"]
ROSTER_OPTIONAL = ["cms_hpt_index_url", "mrf_url", "source_page_url"]

_STRIP_SQL = "nullif(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '')"

VALIDATE_ROSTER_SQL = f"""
SELECT {_STRIP_SQL.format('hospital_key')} AS hospital_key, {_STRIP_SQL.format('hospital_name')} AS hospital_name,
       {_STRIP_SQL.format('state')} AS state, tier, {_STRIP_SQL.format('website_root')} AS website_root,
       CASE WHEN regexp_full_match({_STRIP_SQL.format('ccn')}, '[0-9]+') AND length({_STRIP_SQL.format('ccn')}) < 6
              THEN lpad({_STRIP_SQL.format('ccn')}, 6, '0')
            WHEN regexp_full_match({_STRIP_SQL.format('ccn')}, '[0-9]+') AND length({_STRIP_SQL.format('ccn')}) > 6
              THEN right({_STRIP_SQL.format('ccn')}, 6)
            ELSE {_STRIP_SQL.format('ccn')} END AS ccn,
       {_STRIP_SQL.format('cms_hpt_index_url')} AS cms_hpt_index_url, {_STRIP_SQL.format('mrf_url')} AS mrf_url,
       {_STRIP_SQL.format('source_page_url')} AS source_page_url
FROM hospitals
WHERE {_STRIP_SQL.format('hospital_key')} IS NOT NULL AND {_STRIP_SQL.format('hospital_name')} IS NOT NULL
  AND {_STRIP_SQL.format('state')} IS NOT NULL AND {_STRIP_SQL.format('website_root')} IS NOT NULL
  AND tier IS NOT NULL
"""


def _roster_reason() -> Column:
    missing = [F.when(blank_to_null(c).isNull(), F.lit(f"missing_{c}")) for c in ROSTER_TEXT]
    missing.append(F.when(F.col("tier").isNull(), F.lit("missing_tier")))
    reasons = F.array_compact(F.array(*missing))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, "|"))


def validate_roster(hospitals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the roster into normalised valid rows and quarantined rows with a reason.

    Raises when a hospital key repeats.
    """
    dup = hospitals.groupBy(strip("hospital_key").alias("k")).count().where((F.col("count") > 1) & (F.col("k") != "")).limit(5).collect()
    if dup:
        raise ValueError(f"hospital_key repeats in the roster: {[r['k'] for r in dup]}")
    tagged = hospitals.withColumn("_reason", _roster_reason())
    valid = tagged.where(F.col("_reason").isNull()).select(
        *[blank_to_null(c).alias(c) for c in ROSTER_TEXT[:3]], F.col("tier").cast("int").alias("tier"),
        blank_to_null("website_root").alias("website_root"), normalize_ccn("ccn").alias("ccn"),
        *[blank_to_null(c).alias(c) for c in ROSTER_OPTIONAL])
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantine


def select_roster(hospitals: DataFrame, keys=None, tier: int | None = None) -> DataFrame:
    """Hospitals in ``keys`` (None for all; empty for none) and of ``tier`` (None for any).

    Raises, naming them, when some keys are not in the roster.
    """
    df = hospitals
    if keys is not None:
        keys = list(keys)
        if not keys:
            return df.where(F.lit(False)).select("hospital_key", F.col("tier").cast("int"))
        wanted = df.sparkSession.createDataFrame([(k,) for k in keys], "hospital_key string")
        unknown = wanted.join(df.select("hospital_key"), "hospital_key", "left_anti").distinct().collect()
        if unknown:
            raise ValueError(f"unknown hospital keys: {sorted(r['hospital_key'] for r in unknown)}")
        df = df.join(F.broadcast(wanted.distinct()), "hospital_key", "left_semi")
    if tier is not None:
        df = df.where(F.col("tier") == F.lit(int(tier)))
    return df.select("hospital_key", F.col("tier").cast("int").alias("tier"))


INDEX_KEYS = ["location-name", "source-page-url", "mrf-url", "contact-name", "contact-email"]


def parse_index_entries(index_texts: DataFrame) -> DataFrame:
    """Location entries of each successful index fetch, in block order."""
    body = F.regexp_replace(F.col("body"), "\r", "")
    blocks = F.split(body, r"\n(?:[ \t\f\x0B]*\n)+")

    def block_struct(b):
        lines = F.split(b, "\n")
        pairs = F.transform(
            F.filter(lines, lambda ln: F.instr(ln, ":") > 0),
            lambda ln: F.struct(
                F.lower(strip(F.substring_index(ln, ":", 1))).alias("k"),
                strip(F.regexp_extract(ln, r"(?s)^[^:]*:(.*)$", 1)).alias("v")))
        fields = {}
        def has_key(key):
            return lambda p: p["k"] == F.lit(key)

        for key in INDEX_KEYS:
            hits = F.filter(pairs, has_key(key))
            fields[key] = F.nullif(F.try_element_at(hits, F.lit(-1))["v"], F.lit(""))
        return F.struct(*[fields[k].alias(k.replace("-", "_")) for k in INDEX_KEYS])

    kept = F.filter(F.transform(blocks, block_struct), lambda s: s["mrf_url"].isNotNull())
    ok = index_texts.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    return ok.select("fetch_id", "hospital_key", F.posexplode(kept).alias("entry_pos", "e")).select(
        "fetch_id", "hospital_key", F.col("entry_pos").cast("int"),
        *[F.col(f"e.{k.replace('-', '_')}").alias(k.replace("-", "_")) for k in INDEX_KEYS])


PARSE_INDEX_ENTRIES_SQL = """
WITH b AS (
  SELECT fetch_id, hospital_key, generate_subscripts(blocks, 1) AS bi, unnest(blocks) AS block
  FROM (SELECT fetch_id, hospital_key,
               regexp_split_to_array(replace(body, chr(13), ''), '\\n(?:[ \\t\\f\\x0B]*\\n)+') AS blocks
        FROM index_texts WHERE http_status = 200 AND body IS NOT NULL)),
l AS (SELECT fetch_id, hospital_key, bi, generate_subscripts(lines, 1) AS li, unnest(lines) AS line
      FROM (SELECT *, string_split(block, chr(10)) AS lines FROM b)),
kv AS (SELECT fetch_id, hospital_key, bi, li,
              lower(regexp_replace(split_part(line, ':', 1), '^\\s+|\\s+$', '', 'g')) AS k,
              regexp_replace(substr(line, instr(line, ':') + 1), '^\\s+|\\s+$', '', 'g') AS v
       FROM l WHERE instr(line, ':') > 0),
last AS (SELECT fetch_id, hospital_key, bi, k, arg_max(v, li) AS v FROM kv GROUP BY ALL),
e AS (SELECT fetch_id, hospital_key, bi,
             nullif(max(v) FILTER (WHERE k = 'location-name'), '') AS location_name,
             nullif(max(v) FILTER (WHERE k = 'source-page-url'), '') AS source_page_url,
             nullif(max(v) FILTER (WHERE k = 'mrf-url'), '') AS mrf_url,
             nullif(max(v) FILTER (WHERE k = 'contact-name'), '') AS contact_name,
             nullif(max(v) FILTER (WHERE k = 'contact-email'), '') AS contact_email
      FROM last GROUP BY fetch_id, hospital_key, bi)
SELECT fetch_id, hospital_key,
       CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY bi) - 1 AS INTEGER) AS entry_pos,
       location_name, source_page_url, mrf_url, contact_name, contact_email
FROM e WHERE mrf_url IS NOT NULL
"""


def _name_key(c) -> Column:
    return F.lower(F.regexp_replace(strip(c), r"(?U)\s+", " "))


def discover_sources(hospitals: DataFrame, index_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The discovery manifest per roster hospital, and the entry list it chose from.

    Returns ``(manifest, entries)``; ``entries`` holds the chosen fetch's entries per hospital.
    """
    latest = index_texts.groupBy("hospital_key").agg(
        F.max_by(F.struct("fetch_id", "http_status", "body"), F.struct("fetched_at", "fetch_id")).alias("f"))
    roster = hospitals.select("hospital_key", "hospital_name", "cms_hpt_index_url",
                              blank_to_null("mrf_url").alias("config_mrf_url"))
    j = roster.join(latest, "hospital_key", "left")
    status = (F.when(blank_to_null("cms_hpt_index_url").isNull(), F.lit("skipped_no_url"))
              .when(F.col("f").isNull() | (F.col("f.http_status") != 200), F.lit("http_error"))
              .otherwise(F.lit("ok")))
    j = j.withColumn("index_status", status)
    chosen = j.where(F.col("index_status") == "ok").select(
        "hospital_key", F.col("f.fetch_id").alias("fetch_id"), F.col("f.http_status").alias("http_status"),
        F.col("f.body").alias("body"))
    entries = parse_index_entries(chosen).join(roster.select("hospital_key", "hospital_name"), "hospital_key")
    target, name = _name_key("hospital_name"), _name_key("location_name")
    rank = (F.when(name == target, F.lit(1))
            .when((name != "") & ((F.instr(target, name) > 0) | (F.instr(name, target) > 0)), F.lit(2)))
    picks = entries.groupBy("hospital_key").agg(
        F.count(F.lit(1)).cast("int").alias("entry_count"),
        F.min(F.when(rank.isNotNull(), F.struct(rank.alias("r"), F.col("entry_pos").alias("p"),
                                                 F.col("mrf_url").alias("u")))).alias("best"),
        F.first("mrf_url").alias("_only"))
    m = j.join(picks, "hospital_key", "left")
    n = F.coalesce(F.col("entry_count"), F.lit(0))
    source = (F.when(n == 0, F.when(F.col("index_status") == "http_error", F.lit("config_fallback_index_unavailable"))
                     .otherwise(F.lit("config_only_no_index")))
              .when(F.col("best.r") == 1, F.lit("index_exact_match"))
              .when(F.col("best.r") == 2, F.lit("index_substring_match"))
              .when(n == 1, F.lit("index_single_entry"))
              .otherwise(F.lit("config_fallback_no_match")))
    url = (F.when(n == 0, F.col("config_mrf_url")).when(F.col("best").isNotNull(), F.col("best.u"))
           .when(n == 1, F.col("_only")).otherwise(F.col("config_mrf_url")))
    manifest = m.select("hospital_key", "index_status", n.cast("int").alias("entry_count"),
                        url.alias("selected_mrf_url"), source.alias("mrf_url_source"), "config_mrf_url")
    return manifest, entries.drop("hospital_name")


DISCOVER_SOURCES_SQL = f"""
WITH latest AS (SELECT hospital_key, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM index_texts GROUP BY 1),
f AS (SELECT l.hospital_key, t.fetch_id, t.http_status FROM latest l JOIN index_texts t USING (fetch_id)),
h AS (SELECT h.hospital_key, h.hospital_name, {_STRIP_SQL.format('h.mrf_url')} AS config_mrf_url,
             CASE WHEN {_STRIP_SQL.format('h.cms_hpt_index_url')} IS NULL THEN 'skipped_no_url'
                  WHEN f.fetch_id IS NULL OR f.http_status <> 200 THEN 'http_error' ELSE 'ok' END AS index_status,
             f.fetch_id
      FROM hospitals h LEFT JOIN f USING (hospital_key)),
e AS ({PARSE_INDEX_ENTRIES_SQL}),
he AS (SELECT h.hospital_key, e.entry_pos, e.mrf_url,
              lower(regexp_replace(regexp_replace(coalesce(e.location_name, ''), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nm,
              lower(regexp_replace(regexp_replace(h.hospital_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS tg
       FROM h JOIN e ON h.fetch_id = e.fetch_id AND h.index_status = 'ok'),
r AS (SELECT hospital_key, count(*) AS n,
             arg_min(mrf_url, entry_pos) FILTER (WHERE nm = tg) AS exact_url,
             arg_min(mrf_url, entry_pos) FILTER (WHERE nm <> '' AND (contains(tg, nm) OR contains(nm, tg))) AS sub_url,
             min(mrf_url) AS only_url
      FROM he GROUP BY hospital_key)
SELECT h.hospital_key, h.index_status, CAST(coalesce(r.n, 0) AS INTEGER) AS entry_count,
       CASE WHEN coalesce(r.n, 0) = 0 THEN h.config_mrf_url WHEN r.exact_url IS NOT NULL THEN r.exact_url
            WHEN r.sub_url IS NOT NULL THEN r.sub_url WHEN r.n = 1 THEN r.only_url ELSE h.config_mrf_url END
         AS selected_mrf_url,
       CASE WHEN coalesce(r.n, 0) = 0 THEN
              CASE WHEN h.index_status = 'http_error' THEN 'config_fallback_index_unavailable'
                   ELSE 'config_only_no_index' END
            WHEN r.exact_url IS NOT NULL THEN 'index_exact_match' WHEN r.sub_url IS NOT NULL THEN 'index_substring_match'
            WHEN r.n = 1 THEN 'index_single_entry' ELSE 'config_fallback_no_match' END AS mrf_url_source,
       h.config_mrf_url
FROM h LEFT JOIN r USING (hospital_key)
"""


def successful_downloads(fetch_log: DataFrame, mrf_files: DataFrame) -> DataFrame:
    """Download log rows that landed a known file; exact repeats (same download id) count once."""
    landed = mrf_files.select(F.col("file_path").alias("local_path")).distinct()
    ok = fetch_log.where(F.col("http_status") == 200).dropDuplicates(["download_id"])
    return ok.join(landed, "local_path", "left_semi")


def plan_fetches(manifest: DataFrame, fetch_log: DataFrame, mrf_files: DataFrame, force: bool = False) -> DataFrame:
    """Per hospital with a selected URL: reuse the latest landed download of that URL, or fetch."""
    dl = successful_downloads(fetch_log, mrf_files).groupBy("source_url").agg(
        F.max_by("local_path", F.struct("downloaded_at", "download_id")).alias("reuse_path"))
    sel = manifest.where(F.col("selected_mrf_url").isNotNull()).select("hospital_key", "selected_mrf_url")
    j = sel.join(dl, sel["selected_mrf_url"] == dl["source_url"], "left")
    action = F.when(F.col("reuse_path").isNotNull() & F.lit(not force), F.lit("reuse")).otherwise(F.lit("fetch"))
    return j.select("hospital_key", "selected_mrf_url", action.alias("action"), "reuse_path")


PLAN_FETCHES_SQL = f"""
WITH m AS ({DISCOVER_SOURCES_SQL}),
ok AS (SELECT DISTINCT ON (download_id) * FROM fetch_log
       WHERE http_status = 200 AND local_path IN (SELECT file_path FROM mrf_files)),
d AS (SELECT source_url, arg_max(local_path, (downloaded_at, download_id)) AS reuse_path FROM ok GROUP BY 1)
SELECT m.hospital_key, m.selected_mrf_url, CASE WHEN d.reuse_path IS NOT NULL THEN 'reuse' ELSE 'fetch' END AS action,
       d.reuse_path
FROM m LEFT JOIN d ON m.selected_mrf_url = d.source_url WHERE m.selected_mrf_url IS NOT NULL
"""
