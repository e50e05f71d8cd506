"""Skew-tolerant join of per-key aggregates back to their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have at most one row per key.

    A plain join with an aggregate reuses the aggregate's shuffle, which prevents adaptive query
    execution (AQE) from splitting skewed partitions. Joining on a struct of the keys gives the
    join its own shuffles, which AQE can split.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup_df.withColumn("_lookup_key", join_key).drop(*keys)
    joined = df.withColumn("_lookup_key", join_key).join(
        keyed_lookup, "_lookup_key", how
    )
    return joined.drop("_lookup_key")
