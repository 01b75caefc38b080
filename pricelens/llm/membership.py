"""Telling which rows a small part of the keys can concern, so that the other rows need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap that is broadcast in place of the keys (4 MB).
FILTER_BITS = 1 << 25


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def _bits(members: DataFrame, key: str) -> DataFrame:
    return members.select(_slot(key).alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bitmap"))


def _marked() -> Column:
    byte = F.expr("conv(hex(substring(bitmap, cast(bitmap_bit_position(slot) div 8 as int) + 1, 1)), 16, 10)").cast("int")
    return byte.bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(slot) % 8 as int))")) > 0


def probable_members(members: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Keep the rows of `docs` whose key may be in `members`, without shuffling them.

    The members set bits in a bitmap of FILTER_BITS bits, which is broadcast. It never loses
    a member; when members outnumber the bits it lets more other rows through.
    """
    return (docs.withColumn("slot", _slot(key)).withColumn("bucket", F.expr("bitmap_bucket_number(slot)"))
            .join(F.broadcast(_bits(members, key)), "bucket").where(_marked()).drop("slot", "bucket", "bitmap"))


def split_by_members(members: DataFrame, docs: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of `docs` whose key may be in `members`, and those whose key surely is not; none is shuffled."""
    held = docs.select(F.struct("*").alias("row"), _slot(key).alias("slot")).withColumn("bucket", F.expr("bitmap_bucket_number(slot)"))
    held = held.join(F.broadcast(_bits(members, key)), "bucket", "left")
    marked = F.coalesce(_marked(), F.lit(False))
    return held.where(marked).select("row.*"), held.where(~marked).select("row.*")


def without_members(members: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """The rows of `docs` whose key is not in `members`. A null key is in no table."""
    near, far = split_by_members(members, docs, key)
    return near.join(members.select(key), key, "left_anti").select(*docs.columns).union(far)
