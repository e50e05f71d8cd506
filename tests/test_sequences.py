"""Test per-key sequence operators against plain Python references, with and without chunking."""

from collections import defaultdict
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.operators import sequences
from storepulse.operators.asof import asof_join
from storepulse.operators.matching import (
    interval_join,
    interval_anti_join,
    pair_one_to_one,
)
from storepulse.operators.patterns import detect_bursts, match_sequence
from storepulse.operators.sequences import CHUNK_ROWS_CONFIG_KEY, Sequences
from tests.support import frame, sort_rows, collect_sorted_rows, session_settings

SCHEMA = "key string, ts bigint, seq bigint, value bigint"


def generate_random_events(seed, count=200):
    rng = Random(seed)
    keys = ["hot"] * 12 + [None] * 3 + list("abcdefgh")
    return [
        (rng.choice(keys), rng.randint(-40, 40), seq, rng.choice([None, 1, 2, 3]))
        for seq in rng.sample(range(10_000), count)
    ]


def group_events_by_key(events):
    grouped = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3]):
        grouped[event[0]].append(event)
    return grouped


@pytest.fixture(params=["1", "7", "1000000"], ids="chunks of {}".format)
def chunking(request, spark):
    with session_settings(spark, {CHUNK_ROWS_CONFIG_KEY: request.param}):
        yield


def test_scans_match_reference_regardless_of_chunk_size(spark, chunking):
    events = generate_random_events(1)
    value = F.col("value")
    scanned = Sequences.of(frame(spark, SCHEMA, events), ["key"], ["ts", "seq"]).scan(
        before=sequences.previous_row("seq"),
        after=sequences.next_row("seq"),
        latest=sequences.latest(value),
        upcoming=sequences.next_non_null(value),
        total=sequences.running_sum(F.coalesce(value, F.lit(0))),
        peak=sequences.running_max(value),
    )
    expected = []
    for key_events in group_events_by_key(events).values():
        seqs = [None, *(event[2] for event in key_events), None]
        for index, event in enumerate(key_events):
            preceding = [e[3] for e in key_events[: index + 1] if e[3] is not None]
            following = [e[3] for e in key_events[index:] if e[3] is not None]
            nearest_values = next(reversed(preceding), None), next(
                iter(following), None
            )
            running_aggs = sum(preceding), max(preceding, default=None)
            expected.append(
                (event[2], seqs[index], seqs[index + 2], *nearest_values, *running_aggs)
            )
    actual_df = scanned.derive(
        before=F.col("before.seq"), after=F.col("after.seq")
    ).rows
    assert collect_sorted_rows(actual_df.drop("key", "ts", "value")) == sort_rows(
        expected
    )


@pytest.mark.parametrize("time", ["id div 100", "0"], ids=["all day", "in one instant"])
def test_hot_key_is_spread_across_partitions(spark, time):
    num_rows = 600_000
    df = spark.range(num_rows).selectExpr(
        "if(id % 5 = 0, id, -1) AS key", f"{time} AS at", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = Sequences.of(df, ["key"], ["at", "id"]).scan(
            number=sequences.running_sum(F.lit(1))
        )
        partition_stats_df = numbered.rows.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("number")
        )
        _, sizes, max_row_numbers = zip(*partition_stats_df.collect())
    assert (sum(sizes), max(max_row_numbers)) == (num_rows, num_rows * 4 // 5)
    assert max(sizes) < num_rows / 3


@pytest.mark.parametrize("sides", [("before",), ("after",), ("before", "after")])
def test_asof_join_finds_the_nearest_rows(spark, tiny_chunks, sides):
    left = [*generate_random_events(2), ("hot", None, -1, 0)]
    right = generate_random_events(3, 60)
    dfs = (frame(spark, SCHEMA, events) for events in (left, right))
    joined_df = asof_join(*dfs, ["key"], F.col("ts"), **{side: side for side in sides})

    def find_nearest_seq(key, time, side):
        if key is None or time is None:
            return None
        sign = 1 if side == "after" else -1
        candidates = [(sign * (r[1] - time), r[2]) for r in right if r[0] == key]
        return min(
            (candidate for candidate in candidates if candidate[0] >= 0),
            default=(0, None),
        )[1]

    actual_df = joined_df.select(
        "seq", *(F.col(side).seq.alias(side) for side in sides)
    )
    expected = [
        (seq, *(find_nearest_seq(key, time, side) for side in sides))
        for key, time, seq, _ in left
    ]
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_match_sequence_requires_consecutive_events_and_allows_overlap(spark, chunking):
    events = generate_random_events(4, 400)
    value = F.col("value")
    steps = {"a": value >= 1, "b": value == 2, "c": value >= 2}
    matches_df = match_sequence(
        frame(spark, SCHEMA, events), ["key"], steps, "2 seconds"
    )
    expected = [
        (a[2], b[2], c[2])
        for key, key_events in group_events_by_key(events).items()
        for a, b, c in zip(key_events, key_events[1:], key_events[2:])
        if key and a[3] and b[3] == 2 and c[3] in (2, 3) and c[1] - a[1] < 2
    ]
    assert expected
    assert collect_sorted_rows(
        matches_df.select("a.seq", "b.seq", "c.seq").toDF(*steps)
    ) == sorted(expected)


def test_detect_bursts_matches_timer_based_reference(spark, chunking):
    events = generate_random_events(5)
    expected = []
    for key, key_events in group_events_by_key(events).items():
        pending = key_events if key else []
        for deadline in sorted({event[1] + 2 for event in pending}):
            flushed = [event for event in pending if event[1] <= deadline]
            pending = pending[len(flushed) :]
            expected += [(flushed[0][2], len(flushed))] if flushed else []
    actual_df = detect_bursts(frame(spark, SCHEMA, events), ["key"], "2 seconds")
    assert collect_sorted_rows(actual_df, "seq", "burst_size") == sorted(expected)


def collect_pairs(pairs_df):
    return collect_sorted_rows(
        pairs_df.select("left.seq", "right.seq").toDF("left", "right")
    )


@pytest.mark.parametrize(("lower", "upper"), [(-3, 5), (0, 0), (2, 4), (-9, -7)])
def test_interval_join_and_anti_join_match_reference(spark, tiny_chunks, lower, upper):
    left = generate_random_events(6, 80)
    right = generate_random_events(7, 80)
    dfs = [frame(spark, SCHEMA, events) for events in (left, right)]
    join_args = *dfs, "key", f"{lower} seconds", f"{upper} seconds"
    pairs = [
        (a[2], b[2])
        for a, b in product(left, right)
        if a[0] and a[0] == b[0] and lower <= b[1] - a[1] <= upper
    ]
    matched_left, matched_right = zip(*pairs)
    unmatched = [(event[2], None) for event in left if event[2] not in matched_left]
    unmatched += [(None, event[2]) for event in right if event[2] not in matched_right]
    assert collect_pairs(interval_join(*join_args)) == sorted(pairs)
    assert collect_pairs(interval_anti_join(*join_args)) == sort_rows(unmatched)


def test_interval_join_avoids_comparing_hot_key_rows_just_outside_bounds(spark):
    def make_hot_key_df(default_ts, first_ts):
        ts_expr = f"timestamp_seconds(if(id = 0, {first_ts}, {default_ts})) AS ts"
        return spark.range(300_000).selectExpr("'hot' AS key", ts_expr, "id AS seq")

    pairs_df = interval_join(
        make_hot_key_df(10, 14),
        make_hot_key_df(17, 12),
        "key",
        "-3 seconds",
        "5 seconds",
    )
    timestamps_df = pairs_df.selectExpr("left.ts AS left_ts", "right.ts AS right_ts")
    counts = collect_sorted_rows(timestamps_df.groupBy(*timestamps_df.columns).count())
    assert counts == [(10, 12, 299_999), (14, 12, 1), (14, 17, 299_999)]


def pair_sequentially(events, timeouts):
    """Pair ``(key, time, side, seq)`` events in order, keeping at most one pending per key."""
    matches, pending = {}, {}
    for key, time, side, seq in sorted(events):
        pending_time, pending_side, pending_seq = pending.pop(key, (None, side, None))
        if pending_side != side and time - pending_time <= timeouts[pending_side]:
            matches[seq], matches[pending_seq] = pending_seq, seq
        else:
            pending[key] = time, side, seq
    return {(seq, matches.get(seq))[:: -1 if side else 1] for _, _, side, seq in events}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    drawn=st.lists(
        st.tuples(st.sampled_from("aaab"), st.integers(0, 60), st.integers(0, 1)),
        min_size=40,
    ),
    waits=st.tuples(st.integers(0, 6), st.integers(0, 6)),
)
def test_one_to_one_pairing_matches_sequential_reference(spark, drawn, waits):
    events = [(*event, seq) for seq, event in enumerate(drawn)]
    dfs = [
        frame(
            spark,
            SCHEMA,
            [(key, time, seq, 0) for key, time, s, seq in events if s == side],
        )
        for side in (0, 1)
    ]
    with session_settings(spark, {CHUNK_ROWS_CONFIG_KEY: "3"}):
        pairs_df = pair_one_to_one(*dfs, "key", *(f"{wait} seconds" for wait in waits))
    assert collect_pairs(pairs_df) == sort_rows(pair_sequentially(events, waits))
