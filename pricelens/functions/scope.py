"""The procedure scope: which charge items are total knee replacement.

The scope is a parameter. The default accepts HCPCS/CPT 27447 on code and type alone,
and falls back to DRG 469/470 when the type is a DRG family and the description points
to major joint replacement (an MS-DRG row may also leave the description blank).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.cleaning import normalize_code_type, strip


@dataclass(frozen=True)
class ProcedureScope:
    exact_codes: tuple[str, ...] = ("27447",)
    exact_types: tuple[str, ...] = ("HCPCS", "CPT", "HCPCS/CPT")
    drg_codes: tuple[str, ...] = ("469", "470")
    # Description words (case-insensitive substrings) that mark a DRG 469/470 item as a
    # major joint replacement.
    keywords: tuple[str, ...] = (
        "knee", "hip", "tka", "arthroplasty", "joint replacement", "lower extremity",
        "replacement or reattachment", "femoral", "patella",
    )

    @property
    def all_codes(self) -> tuple[str, ...]:
        return self.exact_codes + self.drg_codes

    def code_prefilter(self, text: Column) -> Column:
        """Cheap test on raw record text: only items that mention a scope code can match; without codes, all can."""
        return F.coalesce(text.rlike("|".join(self.all_codes)), F.lit(False))


DEFAULT_SCOPE = ProcedureScope()
#: Every item, whatever its codes.
ALL_PROCEDURES = ProcedureScope(exact_codes=(), drg_codes=())


def clean_code(c: Column) -> Column:
    """Trim a code and drop a trailing zero fraction (``470.00`` is ``470``); leading zeros stay."""
    return F.regexp_replace(strip(c), r"\.0+$", "")


def _joint_words(description: Column, scope: ProcedureScope) -> Column:
    d = F.lower(F.coalesce(description, F.lit("")))
    hit = F.lit(False)
    for k in scope.keywords:
        hit = hit | d.contains(k)
    return hit


def pair_match(code: Column, code_type: Column, description: Column, scope: ProcedureScope) -> Column:
    """``hcpcs_exact``, ``drg_fallback`` or null for one (code, type) pair of an item."""
    c = clean_code(code)
    t = F.coalesce(normalize_code_type(strip(code_type)), F.lit(""))
    blank_desc = F.coalesce(strip(description), F.lit("")) == ""
    joint = _joint_words(description, scope)
    ms = t.contains("MS") & t.contains("DRG")
    drg_ok = c.isin(list(scope.drg_codes)) & t.contains("DRG") & (joint | (ms & blank_desc))
    return (F.when(c.isin(list(scope.exact_codes)) & t.isin(list(scope.exact_types)), F.lit("hcpcs_exact"))
            .when(drg_ok, F.lit("drg_fallback")))


def best_procedure(pairs: Column, description: Column, scope: ProcedureScope = DEFAULT_SCOPE) -> Column:
    """First exact pair, else first DRG pair, of an item's ordered ``array<struct<code, type>>``.

    Returns ``struct<procedure_code, procedure_code_type, match_method>`` or null.
    """
    tagged = F.transform(pairs, lambda p: F.struct(
        clean_code(p["code"]).alias("procedure_code"),
        F.nullif(strip(p["type"]), F.lit("")).alias("procedure_code_type"),
        pair_match(p["code"], p["type"], description, scope).alias("match_method")))
    exact = F.filter(tagged, lambda x: x["match_method"] == "hcpcs_exact")
    drg = F.filter(tagged, lambda x: x["match_method"] == "drg_fallback")
    return F.coalesce(F.try_element_at(exact, F.lit(1)), F.try_element_at(drg, F.lit(1)))
