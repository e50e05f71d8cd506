"""Joins that match events from two tables by key and time proximity.

Both inputs have the key column, the event time ``ts`` and the arrival order ``seq``. Results
contain the key and two structs, ``left`` and ``right``, holding each side's remaining columns.
For an unmatched event, the missing side is null. Events with a null timestamp are dropped, and
null keys never match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.functions.durations import (
    Duration,
    format_duration,
    non_negative_micros,
    to_micros,
)
from storepulse.functions.times import micros_between, period_index, add_micros
from storepulse.operators.sequences import (
    Sequences,
    next_row,
    latest,
    previous_row,
    next_non_null,
)
from storepulse.operators.tumbling import get_event_time

# Wider buckets replicate fewer rows into a second bucket, but compare more rows per repeated key.
INTERVALS_PER_BUCKET = 4
SKEWED_BUCKET_THRESHOLD = 1_000
SKEW_SAMPLE_FRACTION = 0.01

_LEFT, _RIGHT = 0, 1


def interval_bounds(lower: Duration, upper: Duration) -> tuple[int, int]:
    """Convert both bounds to microseconds and validate that ``lower <= upper``."""
    bounds = to_micros(lower), to_micros(upper)
    if bounds[0] > bounds[1]:
        raise ValueError(
            f"the lower bound {lower!r} lies above the upper bound {upper!r}"
        )
    return bounds


def interval_join(
    left: DataFrame, right: DataFrame, key: str, lower: Duration, upper: Duration
) -> DataFrame:
    """Return all same-key pairs where ``left.ts + lower <= right.ts <= left.ts + upper``.

    Joining on the key and a time bucket distributes a frequently recurring key across the cluster
    and compares each event only with those close in time. Supports batch DataFrames and
    watermarked streams.
    """
    low, high = interval_bounds(lower, upper)
    width = INTERVALS_PER_BUCKET * (high - low) + 1
    buckets = F.sequence(
        *(period_index(add_micros("ts", bound), width) for bound in (low, high))
    )
    left_rows = left.select(
        key, F.explode(buckets), _payload_struct(left, key), get_event_time(left)
    )
    left_rows = left_rows.toDF(key, "bucket", "left", "left_at")
    right_rows = right.select(
        key,
        period_index("ts", width),
        _payload_struct(right, key),
        get_event_time(right),
    )
    right_rows = right_rows.toDF(key, "bucket", "right", "right_at").filter(
        all_present(key, "bucket")
    )

    join_keys = [key, "bucket"]
    if left.isStreaming or right.isStreaming:
        # This form of the time-range condition lets Spark evict buffered rows from the join state.
        pairs = left_rows.join(right_rows, join_keys).filter(
            f"right_at >= left_at - interval {format_duration(max(-low, 0))} and "
            f"right_at <= left_at + interval {format_duration(max(high, 0))}"
        )
    elif _is_skewed(right_rows, join_keys):
        # Avoid a pairwise comparison of two spikes that fall just outside each other's range: join
        # to the distinct right timestamps first, then fetch rows only for the timestamps in range.
        candidates = left_rows.join(
            right_rows.select(*join_keys, "right_at").distinct(), join_keys
        )
        matched_times = candidates.filter(
            micros_between("left_at", "right_at").between(low, high)
        )
        pairs = matched_times.join(right_rows, [*join_keys, "right_at"])
    else:
        pairs = left_rows.join(right_rows, join_keys)
    in_range = micros_between("left.ts", "right.ts").between(low, high)
    return pairs.filter(in_range).select(key, "left", "right")


def _is_skewed(df: DataFrame, join_keys: list[str]) -> bool:
    """Estimate from a sample whether any join key is skewed. Affects only the query plan."""
    counts = (
        df.select(*join_keys)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .count()
    )
    return not counts.filter(
        F.col("count") >= SKEWED_BUCKET_THRESHOLD * SKEW_SAMPLE_FRACTION
    ).isEmpty()


def interval_anti_join(
    left: DataFrame, right: DataFrame, key: str, lower: Duration, upper: Duration
) -> DataFrame:
    """Return the events on either side that :func:`interval_join` leaves unmatched.

    No pairs are generated. Each left event is shifted to the start of its interval and has a match
    if the next right event is within the interval's length. Likewise, a right event has a match
    if the previous left event is within that length.
    """
    low, high = interval_bounds(lower, upper)
    is_left = F.col("side") == _LEFT
    time_us = F.col("at")
    sequences = _interleave_events(left, right, key, left_shift=low).scan(
        last_left=latest(F.when(is_left, time_us)),
        next_right=next_non_null(F.when(~is_left, time_us)),
    )
    gap = F.when(is_left, F.col("next_right") - time_us).otherwise(
        time_us - F.col("last_left")
    )
    is_unmatched = F.col(key).isNull() | gap.isNull() | (gap > high - low)
    return sequences.rows.filter(is_unmatched).select(key, "left", "right")


def pair_one_to_one(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_timeout: Duration,
    right_timeout: Duration,
) -> DataFrame:
    """Match events one-to-one, so that each appears exactly once, either paired or unmatched.

    A key's events are ordered by time, left before right, then by ``seq``, and at most one is
    pending at a time. An event pairs with a pending event from the other side that has not timed
    out. Otherwise it replaces the pending event, which remains unmatched.

    Adjacent events that could pair form chains of alternating sides, and each chain is paired from
    its start. An event therefore starts a pair only if it is on the same side as the first event
    in its chain.
    """
    timeouts = non_negative_micros(left_timeout), non_negative_micros(right_timeout)

    def can_pair(earlier: Column, later: Column) -> Column:
        timeout = F.when(earlier.side == _LEFT, timeouts[_LEFT]).otherwise(
            timeouts[_RIGHT]
        )
        is_match = (earlier.side != later.side) & (later.at - earlier.at <= timeout)
        return F.coalesce(F.col(key).isNotNull() & is_match, F.lit(False))

    current = F.struct("side", "at")
    chained = (
        _interleave_events(left, right, key)
        .scan(
            before=previous_row("side", "at"),
            after=next_row("side", "at", "left", "right"),
        )
        .scan(
            opening_side=latest(
                F.when(~can_pair(F.col("before"), current), F.col("side"))
            )
        )
    )
    matched_event = F.when(can_pair(current, F.col("after")), F.col("after"))
    return chained.rows.filter(F.col("side") == F.col("opening_side")).select(
        key,
        *(
            F.coalesce(side, matched_event[side]).alias(side)
            for side in ("left", "right")
        ),
    )


def _payload_struct(events: DataFrame, key: str) -> Column:
    return F.struct(*(name for name in events.columns if name != key))


def _interleave_events(
    left: DataFrame, right: DataFrame, key: str, left_shift: int = 0
) -> Sequences:
    """Union both sides into one sequence per key, with ``at`` as the time in microseconds."""

    def tag_side(events: DataFrame, side: int, name: str, shift: int) -> DataFrame:
        return events.filter(F.col("ts").isNotNull()).select(
            key,
            (F.unix_micros("ts") + shift).alias("at"),
            F.lit(side).alias("side"),
            "seq",
            _payload_struct(events, key).alias(name),
        )

    left_rows = tag_side(left, _LEFT, "left", left_shift)
    right_rows = tag_side(right, _RIGHT, "right", 0)
    merged = left_rows.unionByName(right_rows, allowMissingColumns=True)
    return Sequences.of(merged, [key], ["at", "side", "seq"])
