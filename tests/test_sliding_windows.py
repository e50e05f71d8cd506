"""Test sliding window counts and rankings against brute-force counts of every window."""

from collections import Counter, defaultdict
from random import Random

import pytest

from storepulse.analyses.items import hot_items, hot_items_by_visitors
from storepulse.operators.sliding import SlidingWindows
from storepulse.sources.feeds import BEHAVIOR
from tests.support import make_events_df, collect_sorted_rows, count_shuffle_rows

# (size, slide) in seconds: tumbling, with gaps, size not a multiple of slide, and heavy overlap.
WINDOW_CONFIGS = [(10, 10), (3, 10), (25, 10), (60, 5), (120, 1), (101, 2)]


def generate_random_views(seed, count, sample_item):
    rng = Random(seed)
    times = (rng.randint(-200, 400) for _ in range(count))
    return [
        (rng.randrange(12), sample_item(rng, time), 1, "pv", time) for time in times
    ]


def window_ends(time, size, slide):
    return range((time // slide + 1) * slide, time + size + 1, slide)


@pytest.mark.parametrize(("size", "slide"), WINDOW_CONFIGS)
def test_counts_and_distinct_counts(spark, size, slide):
    views = generate_random_views(1, 300, lambda rng, _: rng.randrange(3))
    events_df = make_events_df(spark, BEHAVIOR, views)
    windows = SlidingWindows.of(f"{size} seconds", f"{slide} seconds")
    users_by_key = defaultdict(list)
    for user, item, _, _, time in views:
        for end in window_ends(time, size, slide):
            users_by_key[end - size, end, item].append(user)

    counts_df = windows.counts(windows.with_span(events_df), ["item_id"], "views")
    assert collect_sorted_rows(counts_df) == sorted(
        (*key, len(users)) for key, users in users_by_key.items()
    )
    distinct_spans_df = windows.distinct_spans(events_df, ["item_id"], "user_id")
    counts_df = windows.counts(distinct_spans_df, ["item_id"], "visitors")
    assert collect_sorted_rows(counts_df) == sorted(
        (*key, len({*users})) for key, users in users_by_key.items()
    )


ITEM_DISTRIBUTIONS = {
    "long tail": lambda rng, _: int(rng.paretovariate(0.6)) % 500,
    "all alike": lambda rng, _: rng.randrange(400),
    "changing leaders": lambda rng, time: (
        time // 37 + rng.randrange(3) if rng.random() < 0.5 else rng.randrange(100)
    ),
    "steady among spikes": lambda rng, time: (
        -rng.randrange(2)
        if rng.random() < 0.02
        else time // 5 * 100 + rng.randrange(20)
    ),
}


@pytest.mark.parametrize("popularity", ITEM_DISTRIBUTIONS)
@pytest.mark.parametrize(("size", "slide", "n"), [(60, 5, 3), (120, 1, 3), (101, 2, 1)])
def test_pruning_preserves_top_n_ranking(spark, popularity, size, slide, n):
    views = generate_random_views(2, 6_000, ITEM_DISTRIBUTIONS[popularity])
    counts = defaultdict(Counter)
    for _, item, _, _, time in views:
        for end in window_ends(time, size, slide):
            counts[end][item] += 1
    expected = [
        (end - size, end, rank, *entry)
        for end, items in counts.items()
        for rank, entry in enumerate(
            sorted(items.items(), key=lambda e: (-e[1], e[0]))[:n], 1
        )
    ]
    ranking_df = hot_items(
        make_events_df(spark, BEHAVIOR, views), f"{size} seconds", f"{slide} seconds", n
    )
    assert collect_sorted_rows(ranking_df) == sorted(expected)


@pytest.mark.parametrize(("size", "slide"), [(12, 1), (1, 1), (40, 1), (25, 2)])
def test_visitor_ranking_ignores_duplicate_and_incomplete_views(spark, size, slide):
    views = generate_random_views(3, 1_500, lambda rng, _: rng.randrange(6))
    views += [(1, 1, 1, "pv", time) for time in range(-200, 400)]
    incomplete_views = [
        (None, 7, 1, "pv", 5),
        (1, None, 1, "pv", 5),
        (1, 7, 1, "pv", None),
    ]
    visitors = defaultdict(lambda: defaultdict(set))
    for user, item, _, _, time in views:
        for end in window_ends(time, size, slide):
            visitors[end][item].add(user)
    expected = [
        (end - size, end, rank, item, len(items[item]))
        for end, items in visitors.items()
        for rank, item in enumerate(
            sorted(items, key=lambda i: (-len(items[i]), i))[:3], 1
        )
    ]
    events_df = make_events_df(spark, BEHAVIOR, 2 * (views + incomplete_views))
    window_args = f"{size} seconds", f"{slide} seconds"
    assert collect_sorted_rows(
        hot_items_by_visitors(events_df, *window_args)
    ) == sorted(expected)


def test_visitor_ranking_is_empty_for_empty_input(spark):
    assert (
        collect_sorted_rows(hot_items_by_visitors(make_events_df(spark, BEHAVIOR, [])))
        == []
    )


def test_each_shuffle_has_about_one_row_per_view(spark):
    views = [(i, i, 1, "pv", i * 97) for i in range(2_000)]
    ranking_df = hot_items_by_visitors(make_events_df(spark, BEHAVIOR, views))
    assert max(count_shuffle_rows(ranking_df)[-3:]) < 1.2 * len(views)


@pytest.mark.parametrize(
    ("user", "shuffle"), [("0", -1), ("id", -2)], ids=["reloads", "crowd"]
)
def test_hot_item_views_are_preaggregated_before_shuffle(spark, user, shuffle):
    views_df = spark.range(0, 50_000, numPartitions=4).selectExpr(
        f"{user} AS user_id",
        "1 AS item_id",
        "'pv' AS behavior",
        "timestamp_millis(id) AS ts",
    )
    assert count_shuffle_rows(hot_items_by_visitors(views_df))[shuffle] <= 8
