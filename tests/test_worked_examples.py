"""Test boundary conditions of the core analyses on inputs small enough to verify by hand."""

from storepulse.analyses import items, logins, marketing, orders, payments, traffic
from storepulse.sources.feeds import BEHAVIOR, LOGINS, MARKETING, ORDERS, RECEIPTS
from tests.support import make_events_df, collect_sorted_rows

HOUR = 3_600
BROWSING_EVENTS = [
    (1, 30, 7, "pv", 0),
    (2, 20, 7, "pv", 10),
    (1, 20, 7, "pv", 299),
    (3, 10, 7, "pv", 300),
    (3, 40, 7, "pv", 301),
    (4, 40, 7, "buy", 302),
    (1, 30, 7, "pv", HOUR),
]


def test_view_on_hour_boundary_belongs_to_next_window(spark):
    events_df = make_events_df(spark, BEHAVIOR, BROWSING_EVENTS)
    assert collect_sorted_rows(traffic.page_views(events_df)) == [
        (0, HOUR, 5),
        (HOUR, 2 * HOUR, 1),
    ]
    assert collect_sorted_rows(traffic.unique_visitors(events_df)) == [
        (0, HOUR, 3),
        (HOUR, 2 * HOUR, 1),
    ]
    running_counts = collect_sorted_rows(
        traffic.running_unique_visitors(events_df), "seq", "visitors_so_far"
    )
    assert [visitors for _, visitors in running_counts] == [1, 2, 2, 3, 3, 1]


def test_hot_items_breaks_ties_by_item_id_and_includes_trailing_windows(spark):
    ranking_df = items.hot_items(
        make_events_df(spark, BEHAVIOR, BROWSING_EVENTS), slide="5 minutes"
    )
    top_items_by_window = {}
    for window_end, _, item_id, views in collect_sorted_rows(
        ranking_df.drop("window_start")
    ):
        top_items_by_window.setdefault(window_end, []).append((item_id, views))
    assert len(top_items_by_window) == 24
    assert top_items_by_window[300] == [(20, 2), (30, 1)]
    assert (
        top_items_by_window[600]
        == top_items_by_window[HOUR]
        == [(20, 2), (10, 1), (30, 1)]
    )
    assert top_items_by_window[HOUR + 300] == [(10, 1), (30, 1), (40, 1)]
    assert top_items_by_window[HOUR + 600] == top_items_by_window[2 * HOUR] == [(30, 1)]


def test_bitmap_visitors_counts_colliding_users_once(spark):
    events_df = make_events_df(
        spark, BEHAVIOR, [(user_id, 1, 1, "pv", 0) for user_id in (1, 9, 2)]
    )
    assert collect_sorted_rows(traffic.bitmap_visitors(events_df), "visitors") == [(3,)]
    assert collect_sorted_rows(
        traffic.bitmap_visitors(events_df, bits=8), "visitors"
    ) == [(2,)]


def test_marketing_event_is_counted_in_every_overlapping_24_hour_window(spark):
    events_df = MARKETING.from_rows(
        spark, [("d", "view", "web", 4_999), ("d", "uninstall", "web", 0)]
    )
    counts = collect_sorted_rows(
        marketing.channel_counts(events_df), "window_end", "behavior", "events"
    )
    assert counts == [(window_end, "view", 1) for window_end in range(5, 86_401, 5)]


def test_bursts_and_consecutive_failures_differ_on_edge_cases(spark):
    failure_times = {
        1: [0, 1, 2],
        2: [0, 2],
        3: [0, 3],
        4: [0, 1],
        5: [0, 1, 3, 4],
        6: [0, 2, 3, 4],
    }
    failed_logins = [
        (user_id, "ip", "fail", ts)
        for user_id, times in failure_times.items()
        for ts in times
    ]
    events_df = make_events_df(
        spark, LOGINS, [*failed_logins, (4, "ip", "success", 0.5)]
    )
    bursts = collect_sorted_rows(
        logins.login_failure_bursts(events_df), "user_id", "ts", "failures"
    )
    assert bursts == [(1, 0, 3), (2, 0, 2), (4, 0, 2), (5, 0, 2), (6, 0, 2), (6, 3, 2)]
    consecutive_failures = collect_sorted_rows(
        logins.consecutive_login_failures(events_df), "user_id", "ts"
    )
    assert consecutive_failures == [(1, 1), (1, 2), (5, 1), (5, 4), (6, 3), (6, 4)]


def test_order_status_depends_on_next_event_after_create(spark):
    events_by_order = {
        1: [("create", 0)],
        2: [("create", 0), ("pay", 14.999)],
        3: [("create", 0), ("pay", 15)],
        4: [("create", 0), ("modify", 1), ("pay", 2)],
        5: [("create", 0), ("create", 1), ("pay", 2)],
        6: [("pay", 0)],
    }
    rows = [
        (order_id, kind, "", ts)
        for order_id, events in events_by_order.items()
        for kind, ts in events
    ]
    outcomes_df = orders.order_timeouts(make_events_df(spark, ORDERS, rows))
    assert collect_sorted_rows(outcomes_df, "order_id", "create_ts", "status") == [
        (1, 0, "timeout"),
        (2, 0, "success"),
        (3, 0, "timeout"),
        (5, 1, "success"),
    ]


def test_matching_is_many_to_many_and_reconciliation_is_one_to_one(spark):
    payment_times = {"a": [0], "b": [0], "c": [0, 1], "d": [0], "e": [3], "f": [4]}
    receipt_times = {"a": [5], "b": [6], "c": [2], "d": [1, 2], "e": [0], "f": [0]}
    input_dfs = (
        make_events_df(
            spark,
            ORDERS,
            [
                (1, "pay", tx_id, ts)
                for tx_id in payment_times
                for ts in payment_times[tx_id]
            ],
        ),
        make_events_df(
            spark,
            RECEIPTS,
            [
                (tx_id, "card", ts)
                for tx_id in receipt_times
                for ts in receipt_times[tx_id]
            ],
        ),
    )
    columns = "tx_id", "pay_ts", "receipt_ts"
    assert collect_sorted_rows(payments.match_payments(*input_dfs), *columns) == [
        ("a", 0, 5),
        ("c", 0, 2),
        ("c", 1, 2),
        ("d", 0, 1),
        ("d", 0, 2),
        ("e", 3, 0),
    ]
    assert collect_sorted_rows(
        payments.reconcile_payments(*input_dfs), *columns, "status"
    ) == [
        ("a", 0, 5, "matched"),
        ("b", None, 6, "no_payment"),
        ("b", 0, None, "no_receipt"),
        ("c", 0, None, "no_receipt"),
        ("c", 1, 2, "matched"),
        ("d", None, 2, "no_payment"),
        ("d", 0, 1, "matched"),
        ("e", 3, 0, "matched"),
        ("f", None, 0, "no_payment"),
        ("f", 4, None, "no_receipt"),
    ]
