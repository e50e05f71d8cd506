"""Exact top-N items per sliding window, without generating a row for every item and window.

Three pruning steps discard only rows that provably cannot reach the top N:

1. Windows are grouped into blocks. Counting a few top items gives each block a *lower bound*
   (column ``floor``) on the count of the Nth-ranked item in every window of the block.
2. An item can reach a lower bound only if one of its blocks holds a proportional share of it. This
   prunes the long tail before its events are shuffled again (the uniform threshold of Cao and Wang,
   "Efficient Top-K Query Calculation in Distributed Networks", PODC 2004).
3. Among runs that cover identical windows, only the top ``n`` are kept. This bounds the rows per
   window even if all items are equally popular and the lower bounds prune nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import floor_div
from storepulse.operators.ranking import top_n
from storepulse.operators.sliding import SlidingWindows, split_spans
from storepulse.storage.scratch import materialize

BLOCKS_PER_PERIOD = 12
CANDIDATES_PER_RANK = 4


def sliding_top_n(
    spans: DataFrame,
    windows: SlidingWindows,
    item_col: str,
    n: int,
    rank: str,
    count: str,
) -> DataFrame:
    """Return the top ``n`` items by weight in each window, breaking ties by ascending item."""
    spans = spans.select(item_col, "first", "last", "weight").filter(
        F.col("first") <= F.col("last")
    )
    if windows.overlap > 2 * BLOCKS_PER_PERIOD:
        runs = _prune_runs(spans, windows, item_col, n)
    else:
        runs = windows.runs(spans, [item_col])
    candidates = top_n(runs, ["first", "last"], "weight", item_col, n).select(
        F.explode(F.sequence("first", "last")).alias("number"),
        item_col,
        F.col("weight").alias(count),
    )
    ranked = top_n(candidates, ["number"], count, item_col, n, rank)
    return ranked.select(*windows.bounds(F.col("number")), rank, item_col, count)


def _prune_runs(
    spans: DataFrame, windows: SlidingWindows, item_col: str, n: int
) -> DataFrame:
    """Return the runs, split at block boundaries, whose count reaches their block's lower bound."""
    block_length = windows.overlap // BLOCKS_PER_PERIOD
    totals = spans.groupBy(
        item_col, floor_div(F.col("first"), block_length).alias("block")
    ).agg(
        F.sum("weight").alias("weight"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("last").alias("all_until"),
    )
    totals = materialize(totals, "block-totals")
    lower_bounds = materialize(
        _block_lower_bounds(totals, block_length, item_col, n), "floors"
    )
    candidates = _select_candidates(
        totals, lower_bounds, windows.overlap, block_length
    ).select(item_col, "period")
    spans = split_spans(spans, windows.overlap, "period").join(
        materialize(candidates, "nominees"), [item_col, "period"], "left_semi"
    )
    return (
        split_spans(windows.runs(spans, [item_col]), block_length, "block")
        .join(lower_bounds, "block", "left")
        .filter(F.col("weight") >= F.coalesce("floor", F.lit(0)))
    )


def _block_lower_bounds(
    totals: DataFrame, block_length: int, item_col: str, n: int
) -> DataFrame:
    """Return, per block, a count that ``n`` items reach in all of its windows, if one is found."""
    first_covered = F.col("block") + 1
    last_covered = floor_div(F.col("all_until") + 1, block_length) - 1
    item_lower_bounds = (
        top_n(totals, ["block"], "weight", item_col, CANDIDATES_PER_RANK * n)
        .filter(first_covered <= last_covered)
        .withColumn("block", F.explode(F.sequence(first_covered, last_covered)))
        .repartition("block")
        .groupBy("block", item_col)
        .agg(F.sum("weight").alias("floor"))
    )
    nth_ranked = top_n(item_lower_bounds, ["block"], "floor", item_col, n).filter(
        F.col("rank") == n
    )
    return nth_ranked.select("block", "floor")


def _select_candidates(
    totals: DataFrame, lower_bounds: DataFrame, overlap: int, block_length: int
) -> DataFrame:
    """Return the block totals large enough for an item to reach a lower bound, split by period."""
    # The spans that cover one window start in at most this many blocks.
    max_blocks = -(-overlap // block_length) + 1
    source_blocks = F.sequence(F.col("block") - (max_blocks - 1), F.col("block"))
    thresholds = (
        lower_bounds.withColumn("block", F.explode(source_blocks))
        .groupBy("block")
        .agg(F.when(F.count("*") == max_blocks, F.min("floor")).alias("floor"))
    )
    candidates = totals.join(thresholds, "block", "left").filter(
        F.col("weight") * max_blocks >= F.coalesce("floor", F.lit(0))
    )
    return split_spans(candidates, overlap, "period")
