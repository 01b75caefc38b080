"""Column-cleaning expressions.

Every function takes and returns a Column built from native Spark functions, so it
runs inside whole-stage code generation and works on any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that publishers use for "no amount"; compared lower-cased after stripping.
AMOUNT_NULL_TOKENS = ["", "not payable", "n/a", "na", "null", "none"]

# Plain decimal or exponent notation, after commas are removed.
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# What ``(?U)\s`` matches. Trimming these characters is many times faster than a regular expression.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs and Unicode spaces too)."""
    return F.btrim(_c(c).cast("string"), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Strip, and turn an empty result into null."""
    return F.nullif(strip(c), F.lit(""))


def normalize_ccn(c) -> Column:
    """Medicare provider id: digits shorter than 6 are zero-padded, longer keep their last 6."""
    s = blank_to_null(c)
    return (
        F.when(s.rlike(r"^[0-9]+$") & (F.length(s) < 6), F.lpad(s, 6, "0"))
        .when(s.rlike(r"^[0-9]+$") & (F.length(s) > 6), F.substring(s, -6, 6))
        .otherwise(s)
    )


def normalize_zip5(c) -> Column:
    """ZIP code: digits are zero-padded to 5 and never cut."""
    s = blank_to_null(c)
    return F.when(s.rlike(r"^[0-9]+$") & (F.length(s) < 5), F.lpad(s, 5, "0")).otherwise(s)


def normalize_payer_name(c) -> Column:
    """Lower-case, collapse every run outside [0-9a-z] to one space, trim; empty is null."""
    s = F.regexp_replace(F.lower(_c(c)), r"[^0-9a-z]+", " ")
    return F.nullif(F.trim(s), F.lit(""))


def amount_is_null_token(c) -> Column:
    s = strip(c)
    return s.isNull() | F.lower(s).isin(AMOUNT_NULL_TOKENS)


def parse_amount(c) -> Column:
    """Parse published money text to a double; null for sentinels and for anything unparseable."""
    s = strip(c)
    t = F.replace(s, F.lit(","), F.lit(""))
    return F.when(~amount_is_null_token(c) & t.rlike(_DECIMAL_RE), t.cast("double"))


def amount_is_bad(c) -> Column:
    """True when a value is present but is not a number (for example ``$5`` or ``50%``)."""
    s = strip(c)
    t = F.replace(s, F.lit(","), F.lit(""))
    return F.coalesce(~amount_is_null_token(c) & ~t.rlike(_DECIMAL_RE), F.lit(False))


def normalize_billing_code(c) -> Column:
    """Trim a code and drop a zero fraction (``470.00`` is ``470``); leading zeros stay."""
    s = blank_to_null(c)
    return F.regexp_replace(s, r"\.0+$", "")


def normalize_code_type(c) -> Column:
    """Upper-case a code type and remove all whitespace (``ms drg`` is ``MSDRG``)."""
    return F.upper(F.translate(_c(c), WHITESPACE, ""))


def ein_from_file_name(c) -> Column:
    """The first nine characters of a file name when they are all digits, else null."""
    return F.nullif(F.regexp_extract(_c(c), r"^([0-9]{9})", 1), F.lit(""))


def template_family(version_raw) -> Column:
    """Template family from a stated version.

    The first 2 or 3 with no digit on either side decides; failing that, the first 2
    or 3 followed by a dot and a digit; else ``unknown``.
    """
    v = _c(version_raw)
    alone = F.regexp_extract(v, r"(?<![0-9])([23])(?![0-9])", 1)
    dotted = F.regexp_extract(v, r"([23])\.[0-9]", 1)
    digit = F.when(v.isNull(), F.lit("")).when(alone != "", alone).otherwise(dotted)
    return F.when(digit == "2", "v2").when(digit == "3", "v3").otherwise("unknown")


def flag_tokens(c) -> Column:
    """Pipe-joined flags as an array of trimmed, non-empty tokens (null input gives empty)."""
    parts = F.split(F.coalesce(_c(c), F.lit("")), r"\|")
    return F.filter(F.transform(parts, lambda t: F.trim(t)), lambda t: t != "")


def join_flags(arr) -> Column:
    """Ordered de-duplicated flags as one pipe-joined string; null when there are none."""
    a = F.array_distinct(F.array_compact(_c(arr)))
    return F.when(F.size(a) > 0, F.array_join(a, "|"))


def utc_iso(c) -> Column:
    """Timestamp as a UTC ``YYYY-MM-DDTHH:MM:SSZ`` string (whole seconds)."""
    return F.date_format(F.to_utc_timestamp(_c(c), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
