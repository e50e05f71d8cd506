"""Sparse, distributed bitmaps stored as one row per non-empty 64-bit word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import floor_div

WORD_BITS = 64


def single_bit(position: Column) -> Column:
    """Return a bitmask with only the bit at ``position`` modulo 64 set."""
    shift = F.pmod(position, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)


def with_bitmap_word(df: DataFrame, offset: Column) -> DataFrame:
    """Add the word index (``word``) and bitmask (``bits``) for the bit at ``offset``."""
    # Use a temporary column so that an expensive hash is not duplicated in the query plan.
    offset_col = F.col("_offset")
    bitmap_columns = {
        "word": floor_div(offset_col, WORD_BITS),
        "bits": single_bit(offset_col),
    }
    return df.withColumn("_offset", offset).withColumns(bitmap_columns).drop("_offset")
