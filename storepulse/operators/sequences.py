"""Skew-tolerant window functions over each key's rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. :class:`Sequences` first detects
hot keys, which have too many rows for one task, and splits them into consecutive chunks. Each
window function runs within a chunk, and a table with one row per chunk supplies the carry-over
from the other chunks. Sampling only selects the split points; results are exact wherever they
fall. Without hot keys the plan is an ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.storage.scratch import materialize

CHUNK_ROWS_CONFIG_KEY = "spark.storepulse.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
CHUNKS_PER_PARTITION = 8
SAMPLES_PER_CHUNK = 16
# Skip sampling for tables of up to this many chunks, which a single task can process quickly.
FEW_CHUNKS = 5
# Caps the number of split points and carry-over rows, regardless of data size.
MAX_CHUNKS = 65_536
# Split points may contain strings of any length. Above this size, use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20

# Columns for a row's hot key ID (null for other keys) and its chunk index within that key.
_HEAVY, _CHUNK = "_heavy", "_chunk"
_SPLIT_POINTS_COLUMN = "_cuts"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be evaluated per chunk.

    ``local`` evaluates it within one chunk. ``summary`` aggregates a chunk, given the rows' sort
    key; ``across`` aggregates the summaries of the preceding chunks (or the following ones, if
    ``looks_ahead`` is set); and ``combine`` merges that aggregate into the local value.
    """

    local: Callable[[WindowSpec, WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str], Column] = lambda summary: F.last(summary, ignorenulls=True)
    combine: Callable[[Column, Column], Column] = F.coalesce
    looks_ahead: bool = False


def previous_row(*columns: str) -> Scan:
    """Get the previous row's ``columns`` as a struct, or null for a key's first row."""
    return Scan(
        local=lambda forward, _: _struct_at_offset(F.lag, columns, forward),
        summary=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
    )


def next_row(*columns: str) -> Scan:
    """Get the next row's ``columns`` as a struct, or null for a key's last row."""
    return Scan(
        local=lambda forward, _: _struct_at_offset(F.lead, columns, forward),
        summary=lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        looks_ahead=True,
    )


def latest(value: Column) -> Scan:
    """Get the last non-null ``value`` at or before the current row (forward fill)."""
    return Scan(
        local=lambda forward, _: F.last(value, ignorenulls=True).over(
            _cumulative_frame(forward)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def next_non_null(value: Column) -> Scan:
    """Get the first non-null ``value`` at or after the current row (backward fill)."""
    return Scan(
        local=lambda _, backward: F.last(value, ignorenulls=True).over(
            _cumulative_frame(backward)
        ),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        looks_ahead=True,
    )


def running_sum(value: Column) -> Scan:
    """Sum ``value``, which must not be null, up to and including the current row."""
    return Scan(
        local=lambda forward, _: F.sum(value).over(_cumulative_frame(forward)),
        summary=lambda _: F.sum(value),
        across=F.sum,
        combine=lambda local, carry_over: local + F.coalesce(carry_over, F.lit(0)),
    )


def running_max(value: Column) -> Scan:
    """Get the maximum ``value`` up to and including the current row."""
    return Scan(
        local=lambda forward, _: F.max(value).over(_cumulative_frame(forward)),
        summary=lambda _: F.max(value),
        across=F.max,
        combine=F.greatest,
    )


@dataclass(frozen=True)
class Sequences:
    """A batch DataFrame ordered within each key. All steps share one shuffle."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> "Sequences":
        """Order ``rows`` ascending, nulls first. A null key is treated like any other key.

        This eagerly counts and samples the rows. If they are expensive to compute, pass a cheaper
        DataFrame with the same key and order columns as ``sized_by``.

        Rows that tie on ``order`` cannot be split across chunks, so the ordering should be unique,
        or duplicate rows should be aggregated first.
        """
        split_points = _choose_split_points(
            rows if sized_by is None else sized_by, keys, order
        )
        if split_points is None:
            return cls(rows, keys, order)
        return cls(_with_chunks(rows, split_points, keys, order), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_HEAVY, _CHUNK)

    def derive(self, **columns: Column) -> "Sequences":
        """Add or replace columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: Scan) -> "Sequences":
        """Add or replace one column per window function.

        If there are hot keys, this eagerly makes one pass over their rows.
        """
        is_chunked = _CHUNK in self._rows.columns
        window = Window.partitionBy(
            *self.keys, *([_HEAVY, _CHUNK] if is_chunked else [])
        )
        forward = window.orderBy(*self.order)
        backward = window.orderBy(*map(F.desc, self.order))
        local = self.derive(
            **{name: s.local(forward, backward) for name, s in scans.items()}
        )
        if not is_chunked:
            return local
        # Materialize so that later steps do not recompute this for their own carry-over tables.
        # This also gives Spark its size in bytes, so it is broadcast only when small.
        carry_over = materialize(self._carried(scans), "carried")
        combined = (
            local._rows.join(carry_over, [_HEAVY, _CHUNK], "left")
            .withColumns(
                {
                    name: s.combine(F.col(name), F.col("_carried")[name])
                    for name, s in scans.items()
                }
            )
            .drop("_carried")
        )
        return replace(self, _rows=combined)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each chunk's carry-over from the other chunks of its key, per window function."""
        sort_key = F.struct(*self.order)
        summaries = (
            self._rows.filter(F.col(_HEAVY).isNotNull())
            .groupBy(_HEAVY, _CHUNK)
            .agg(*(s.summary(sort_key).alias(name) for name, s in scans.items()))
        )
        window = Window.partitionBy(_HEAVY).rowsBetween(Window.unboundedPreceding, -1)
        preceding = window.orderBy(_CHUNK)
        following = window.orderBy(F.desc(_CHUNK))
        carry_over_exprs = [
            s.across(name).over(following if s.looks_ahead else preceding).alias(name)
            for name, s in scans.items()
        ]
        return summaries.select(
            _HEAVY, _CHUNK, F.struct(*carry_over_exprs).alias("_carried")
        )


def _struct_at_offset(
    offset: Callable[..., Column], columns: Sequence[str], window: WindowSpec
) -> Column:
    """Apply lag or lead per column, as a struct would be built before the shuffle and widen it."""
    row_exists = offset(F.lit(True)).over(window)
    return F.when(
        row_exists,
        F.struct(*(offset(name).over(window).alias(name) for name in columns)),
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _choose_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return one row per hot key with its sorted split points, or None if there are no hot keys."""
    spark = rows.sparkSession
    partition_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_chunk_rows = int(
        spark.conf.get(CHUNK_ROWS_CONFIG_KEY, str(DEFAULT_MIN_CHUNK_ROWS))
    )
    row_count = rows.count()
    chunk_rows = max(
        min_chunk_rows,
        ceil(row_count / min(CHUNKS_PER_PARTITION * partition_count, MAX_CHUNKS)),
    )
    if row_count <= FEW_CHUNKS * min_chunk_rows:
        return None

    samples_per_chunk = min(SAMPLES_PER_CHUNK, chunk_rows)
    split_points = (
        rows.select(F.struct(*keys).alias("_key"), F.struct(*order).alias("position"))
        .sample(samples_per_chunk / chunk_rows, seed=0)
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy("_key").orderBy("position")),
        )
        .filter(F.col("number") % samples_per_chunk == 0)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set("position")).alias(_SPLIT_POINTS_COLUMN))
        .toArrow()
    )
    return split_points if split_points.num_rows else None


def _with_chunks(
    rows: DataFrame, split_points: pa.Table, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's hot key ID and chunk index (the number of split points before the row).

    The split points are a literal table, so chunking is deterministic across passes and task
    retries.
    """
    max_splits = max(map(len, split_points[_SPLIT_POINTS_COLUMN]))
    hot_keys = rows.sparkSession.createDataFrame(
        split_points.append_column(_HEAVY, [range(split_points.num_rows)])
    )
    hot_keys = hot_keys.hint(
        "broadcast" if split_points.nbytes <= MAX_BROADCAST_BYTES else "merge"
    )

    sort_key = F.col("_position")
    chunk_index = F.col(_CHUNK)
    chunked = rows.join(hot_keys, F.struct(*keys) == F.col("_key"), "left")
    chunked = chunked.withColumns(
        {
            "_position": F.when(F.col(_HEAVY).isNotNull(), F.struct(*order)),
            _CHUNK: F.lit(0),
        }
    )
    # Unroll the binary search so that it stays within Spark's generated code.
    for bit in reversed(range(max_splits.bit_length())):
        candidate = chunk_index + (1 << bit)
        is_past_split = F.get(_SPLIT_POINTS_COLUMN, candidate - 1) < sort_key
        chunked = chunked.withColumn(
            _CHUNK, F.when(is_past_split, candidate).otherwise(chunk_index)
        )
    return chunked.select(*rows.columns, _HEAVY, _CHUNK)
