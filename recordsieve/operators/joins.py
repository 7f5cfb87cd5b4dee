"""Joins against small tables, with the size of the small side known.

A one-row side (a global aggregate) is small by construction and is always
broadcast. Any other side is broadcast only after counting it against a row
limit; above the limit the join stays a shuffle join, which adaptive
execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast a checked side up to this many rows.
BROADCAST_ROWS = 1_000_000

# Words of 64 bits in one row of a table of bits, and the most rows it may have
# (32 MB in all).
BIT_WORDS = 512
BIT_ROWS = 8192


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every
    row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when it holds at most ``max_rows``
    rows. ``small`` should be cheap to count (written, or an aggregate of
    few groups): it is counted once, stopping at ``max_rows + 1``."""
    n = small.limit(max_rows + 1).count()
    return big.join(F.broadcast(small) if n <= max_rows else small, on, how)


def likely_matches(df: DataFrame, key: str, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``wanted``, and a few others; with
    ``left_anti`` all rows but these. Both hold 64-bit hashes; ``wanted`` has one
    column and should be cheap to read.

    Each wanted hash sets two bits of a broadcast table of bounded size, so
    that rows without a partner are dropped where they are read. Join the rest:
    the more hashes are wanted, the more rows without a partner stay."""
    count, rows = wanted.count(), 1
    while rows < BIT_ROWS and rows * BIT_WORDS * 4 < count:  # 16 bits for each hash
        rows *= 2

    def word(h: Column) -> Column:
        return h.bitwiseAND(F.lit(rows * BIT_WORDS - 1))

    def mask(h: Column) -> Column:
        one = lambda at: F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(F.lit(63)).cast("int"))
        return one(F.shiftrightunsigned(h, 58)).bitwiseOR(one(F.shiftrightunsigned(h, 52)))

    h = F.col(wanted.columns[0])
    none = df.sparkSession.range(rows * BIT_WORDS).select(F.col("id").alias("_word"), F.lit(0).cast("bigint").alias("_mask"))
    words = wanted.select(word(h).alias("_word"), mask(h).alias("_mask")).unionByName(none).groupBy("_word").agg(F.bit_or("_mask").alias("_mask"))
    in_order = F.sort_array(F.collect_list(F.struct("_word", "_mask")))
    bits = words.groupBy(F.shiftright("_word", 9).alias("_bit_row")).agg(in_order.getField("_mask").alias("_bits"))
    mine = F.col(key)
    found = F.get("_bits", mine.bitwiseAND(F.lit(BIT_WORDS - 1)).cast("int")).bitwiseAND(mask(mine)) == mask(mine)
    return df.join(F.broadcast(bits), (F.shiftright(word(mine), 9) == F.col("_bit_row")) & found, how)
