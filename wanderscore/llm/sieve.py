"""Prefilter rows before a join using a bounded-size hash bitmap, similar to a Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most 2**21 rows of two longs, regardless of the number of hashes.
_SIEVE_BITS = 21


def filter_possible_matches(
    df: DataFrame, lookup_df: DataFrame, hash_col: str
) -> DataFrame:
    """Return rows whose ``hash_col`` value is in ``lookup_df``, plus a few false positives."""
    joined_df, is_set = _join_filter_bits(df, lookup_df, hash_col, "inner")
    return joined_df.where(is_set).select(df.columns)


def exclude_possible_matches(
    df: DataFrame, lookup_df: DataFrame, hash_col: str
) -> DataFrame:
    """Return the rows that ``filter_possible_matches`` drops. None has a match in ``lookup_df``."""
    joined_df, is_set = _join_filter_bits(df, lookup_df, hash_col, "left")
    return joined_df.where(~is_set.eqNullSafe(True)).select(df.columns)


def _join_filter_bits(
    df: DataFrame, lookup_df: DataFrame, hash_col: str, how: str
) -> tuple[DataFrame, Column]:
    slot = F.shiftrightunsigned(hash_col, 64 - _SIEVE_BITS).alias("slot")
    bit_mask = F.expr(f"shiftleft(1L, CAST({hash_col} & 63 AS INT))")
    bitmap_df = lookup_df.groupBy(slot).agg(F.bit_or(bit_mask).alias("bits"))
    joined_df = df.withColumn("slot", slot).join(F.broadcast(bitmap_df), "slot", how)
    return joined_df, F.col("bits").bitwiseAND(bit_mask) != 0
