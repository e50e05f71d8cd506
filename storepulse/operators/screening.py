"""Bitmap pre-filter that keeps wide rows out of a join when they cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.bitmaps import with_bitmap_word

# The broadcast bitmap has at most 2^20 words, regardless of the number of listed rows.
SCREEN_BITS = 1 << 26


def screen(rows: DataFrame, listed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches.

    The first DataFrame contains every row whose ``key`` is in ``listed``, null included. As with a
    Bloom filter, hash collisions add false positives, and nearly all rows pass once ``listed`` has
    hundreds of millions of keys.
    """
    offset = F.pmod(F.xxhash64("key"), F.lit(SCREEN_BITS))
    key_bits = with_bitmap_word(listed.select(F.col(key).alias("key")), offset)
    bitmap = key_bits.groupBy("word").agg(F.bit_or("bits").alias("marked"))
    probes = with_bitmap_word(
        rows.select(F.struct("*").alias("row"), F.col(key).alias("key")), offset
    )
    joined = probes.join(F.broadcast(bitmap), "word", "left")
    might_match = F.coalesce("marked", F.lit(0)).bitwiseAND(F.col("bits")) != 0
    return joined.filter(might_match).select("row.*"), joined.filter(
        ~might_match
    ).select("row.*")
