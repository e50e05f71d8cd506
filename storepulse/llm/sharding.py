"""Dividing rows into shards of nearly equal size that are ranges of a key, by sampled splitters.

Keys are drawn with chances in proportion to their rows' size, and cut the rows into many small
ranges. Ranges that still turn out too large are cut again in the same way: between keys, or inside
a key that is too large by itself. The exact sizes of the ranges then give the quantiles at which
one shard ends and the next begins. A task only ever sorts a range, never a shard.
"""

from bisect import bisect_right
from itertools import count
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from storepulse.functions.parameters import require_positive_int
from storepulse.llm.sampling import deterministic_uniform
from storepulse.storage.scratch import materialize

# Rows are ordered by these columns. A splitter is the first few of them.
_SORT_COLUMNS = ("key", "tiebreak", "serial")
_MAX_LONG = 2**63 - 1


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    key: Column,
    tiebreak: Column,
    samples_per_shard: int = 256,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each row's ``shard``, from 0, and its ``slot`` there, from 0 and without gaps.

    Rows are ordered by ``key`` as text (null as empty), then by the integer ``tiebreak`` (null
    last), then as they were read. ``size`` counts as at least 1, also if it is null. A shard
    differs from the mean size by at most ``tolerance`` times that mean, or by the largest row if
    that is more. Rows of one key stay together unless they are larger than that themselves. With
    few rows, some shards stay empty.

    The plan has about ``shards * samples_per_shard`` ranges, whatever the number of rows.
    """
    samples = require_positive_int(shards, "shards") * require_positive_int(
        samples_per_shard, "samples"
    )
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive: {tolerance!r}")
    table = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        F.coalesce(key.cast("string"), F.lit("")).alias("key"),
        F.coalesce(tiebreak.cast("bigint"), F.lit(_MAX_LONG)).alias("tiebreak"),
        F.monotonically_increasing_id().alias("serial"),
    )
    table = materialize(table, "unsharded")
    total, largest = (
        figure or 1 for figure in table.agg(F.sum("size"), F.max("size")).first()
    )
    limit = max(tolerance * total / shards, largest)

    splitters = sorted(
        _sample_range_bounds(table.withColumn("depth", F.lit(1)), total / samples, 0)
    )
    for attempt in count(1):
        ranged = table.withColumn("range", _range_index(splitters))
        ranges = _collect_range_stats(ranged)
        if not (overfull := [found for found in ranges if found.size > limit]):
            break
        splitters = sorted(
            {*splitters, *_split_oversized_ranges(ranged, overfull, limit / 8, attempt)}
        )

    placed = ranged.join(
        F.broadcast(_assign_ranges_to_shards(table, ranges, shards, total)), "range"
    )
    place_in_range = F.row_number().over(
        Window.partitionBy("range").orderBy(*_SORT_COLUMNS)
    )
    slot = F.col("first_slot") + place_in_range - 1
    whole = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return placed.withColumn("slot", slot).select(whole.alias("row")).select("row.*")


def write_shards(
    assigned: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write rows as Parquet to the new ``folder/shard=<n>/part=<k>``, in order of ``slot``.

    Each part is one file, so that many tasks can write a large shard.
    """
    part = F.floor(F.col("slot") / require_positive_int(rows_per_file, "rows_per_file"))
    parts = assigned.withColumn("part", part).repartition("shard", "part")
    ordered = parts.sortWithinPartitions("shard", "part", "slot")
    ordered.write.partitionBy("shard", "part").parquet(folder)


def _sample_range_bounds(rows: DataFrame, spacing: float, seed: int) -> set[tuple]:
    """About one splitter per ``spacing`` of size, each as long as its rows' ``depth``."""
    prefix = [
        F.when(F.col("depth") > at, F.col(name)).alias(name)
        for at, name in enumerate(_SORT_COLUMNS)
    ]
    weighed = rows.groupBy(*prefix).agg(F.sum("size").alias("size"))
    drawn = weighed.filter(
        deterministic_uniform(*_SORT_COLUMNS, F.lit(seed)) * spacing < F.col("size")
    )
    splitters = set()
    for *position, size in drawn.collect():
        start = tuple(value for value in position if value is not None)
        # A heavy key also gets a splitter just after it, and so a range of its own.
        splitters.update([start, (*start, inf)] if size > spacing else [start])
    return splitters


def _split_oversized_ranges(
    ranged: DataFrame, overfull: list[Row], spacing: float, seed: int
) -> set[tuple]:
    """Splitters inside the overfull ranges, in the first column in which their rows differ."""
    depths = {
        found.range: next(at for at in count(1) if found.first[:at] != found.last[:at])
        for found in overfull
    }
    listed = pa.table({"range": list(depths), "depth": list(depths.values())})
    inside = ranged.join(
        F.broadcast(ranged.sparkSession.createDataFrame(listed)), "range"
    )
    # Cutting off the end makes each range smaller even if nothing is drawn in it.
    ends = {found.last[: depths[found.range]] for found in overfull}
    return _sample_range_bounds(inside, spacing, seed) | ends


def _range_index(splitters: list[tuple]) -> Column:
    @F.arrow_udf("bigint")
    def range_number(
        keys: pa.Array, tiebreaks: pa.Array, serials: pa.Array
    ) -> pa.Array:
        positions = zip(keys.to_pylist(), tiebreaks.to_pylist(), serials.to_pylist())
        return pa.array(
            [bisect_right(splitters, position) for position in positions], pa.int64()
        )

    # A join on a column that might be null would run the function twice, once to test for that.
    return F.coalesce(range_number(*_SORT_COLUMNS), F.lit(0))


def _collect_range_stats(ranged: DataFrame) -> list[Row]:
    position = F.struct(*_SORT_COLUMNS)
    figures = ranged.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
    )
    return sorted(figures.collect())


def _assign_ranges_to_shards(
    table: DataFrame, ranges: list[Row], shards: int, total: int
) -> DataFrame:
    """Each ``range`` with the ``shard`` in which its middle falls, and its ``first_slot`` there."""
    layout, size_before, filled = [], 0, [0] * shards
    for found in ranges:
        shard = (2 * size_before + found.size) * shards // (2 * total)
        layout.append(
            {"range": found.range, "shard": shard, "first_slot": filled[shard]}
        )
        size_before += found.size
        filled[shard] += found.rows
    schema = pa.schema(
        {"range": pa.int64(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return table.sparkSession.createDataFrame(pa.Table.from_pylist(layout, schema))
