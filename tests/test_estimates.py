"""Test that approximate queries stay within their error bounds, even with sketches at capacity."""

from bisect import bisect_left, bisect_right

import duckdb
import pytest

from storepulse.queries import items, marketing, payments, traffic
from tests.support import connect_duckdb, collect_sorted_rows

HIGH_CARDINALITY_TABLES_SQL = {
    "behavior_events": """
        SELECT i AS seq, (hash(i) % (30000 + i // 3))::BIGINT AS user_id,
               floor(pow(200000, (hash(i, 1) % 100000) / 100000))::BIGINT AS item_id,
               nullif(i % 3, 0)::INT AS category_id, 'pv' AS behavior,
               86400 * (i // 80000) + i % 3600 AS epoch_s
        FROM range(320000) AS numbers(i)
    """,
    "marketing_events": """
        SELECT (hash(i) % 40000 + 15000 * (i % 4))::TEXT AS user_id, 'view' AS behavior,
               (i % 4)::TEXT AS channel, i AS epoch_ms
        FROM range(300000) AS numbers(i)
    """,
    "order_events": """
        SELECT i AS seq, i AS order_id, 'pay' AS event_type, i::TEXT AS tx_id, i AS epoch_s
        FROM range(150000) AS numbers(i)
    """,
    "receipt_events": """
        SELECT i AS seq, i::TEXT AS tx_id, nullif(i % 2, 0)::TEXT AS pay_channel,
               i + (hash(i) % 90000)::BIGINT - 500 AS epoch_s
        FROM range(150000) AS numbers(i)
    """,
}


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("crowd")
    for table_name, sql in HIGH_CARDINALITY_TABLES_SQL.items():
        duckdb.sql(sql).write_parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["odd_dir", "crowd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql, num_key_cols):
    return {
        row[:num_key_cols]: row[num_key_cols:]
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def collect_by_key(df, num_key_cols):
    rows = collect_sorted_rows(df)
    values_by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def about(expected, scale=None):
    return pytest.approx(expected, abs=max(2, 0.05 * (scale or expected)))


def test_approx_hourly_visitors_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT epoch(window_start), epoch(window_end), count(*), count(DISTINCT user_id)
        FROM ({traffic.USER_VIEWS_SQL}) GROUP BY ALL
    """
    exact = query_exact_results(data_dir, sql, 2)
    expected = {
        window: (views, about(users)) for window, (views, users) in exact.items()
    }
    assert (
        collect_by_key(traffic.approx_unique_visitors(spark, data_dir), 2) == expected
    )


def test_visitor_sketch_rollup_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT grain, period_start::DATE, scope, category_id, visitors
        FROM ({traffic.TRAFFIC_ROLLUP_SQL}) WHERE grain <> 'hour' AND visitors > 0
    """
    expected = {
        key: (about(users),)
        for key, (users,) in query_exact_results(data_dir, sql, 4).items()
    }
    assert collect_by_key(traffic.visitor_sketch_rollup(spark, data_dir), 4) == expected


def test_new_visitors_are_never_overcounted(spark, data_dir):
    sql = f"""
        SELECT day, count(DISTINCT user_id), count(DISTINCT user_id) FILTER (day = first_day)
        FROM (SELECT user_id, ts::DATE AS day, min(day) OVER (PARTITION BY user_id) AS first_day
              FROM ({traffic.USER_VIEWS_SQL}))
        GROUP BY day
    """
    exact = query_exact_results(data_dir, sql, 1)
    actual = collect_by_key(traffic.approx_new_visitors(spark, data_dir), 1)
    assert actual.keys() == exact.keys()
    for day, (visitors, new_visitors) in exact.items():
        assert actual[day][0] == visitors
        assert (
            (new_visitors if day == min(exact) else 0.99 * new_visitors)
            <= actual[day][1]
            <= new_visitors
        )


def test_approx_hot_items_finds_heavy_hitters(spark, data_dir):
    sql = f"""
        SELECT ts::DATE AS day, item_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM ({traffic.VIEWS_SQL}) WHERE item_id IS NOT NULL GROUP BY 1, 2
    """
    exact = query_exact_results(data_dir, sql, 2)
    actual = collect_by_key(items.approx_hot_items(spark, data_dir), 2)
    assert {
        key for key, (views, total) in exact.items() if views >= 0.005 * total
    } <= actual.keys()
    for key, estimates in actual.items():
        views, total = exact[key]
        assert views >= 0.004 * total
        assert estimates == (pytest.approx(views, abs=0.001 * total), total)


def test_receipt_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        WITH {payments.PAYMENT_RECEIPT_CTES_SQL}
        SELECT channel, list(lag ORDER BY lag)
        FROM (SELECT first(pay_channel ORDER BY receipt_s, receipt_seq) AS channel,
                     min(receipt_s) - min(pay_s) AS lag
              FROM payments JOIN receipts USING (tx_id) GROUP BY tx_id)
        GROUP BY channel
    """
    exact = query_exact_results(data_dir, sql, 1)
    actual = collect_by_key(payments.approx_receipt_lag(spark, data_dir), 2)
    assert actual.keys() == {
        (*channel, pct) for channel in exact for pct in (1, 50, 90, 99)
    }
    for (channel, pct), (count, lag) in actual.items():
        (lags,) = exact[channel,]
        min_rank = bisect_left(lags, lag) + 1
        max_rank = bisect_right(lags, lag)
        tolerance = 0.002 * count + 1
        assert count == len(lags) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_channel_audience_overlap_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT channel, list(DISTINCT user_id) FROM marketing_events
        WHERE user_id IS NOT NULL AND channel IS NOT NULL AND behavior IS DISTINCT FROM 'uninstall'
        GROUP BY channel
    """
    audiences = {
        channel: set(devices)
        for channel, devices in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    actual = collect_by_key(marketing.channel_audience_overlap(spark, data_dir), 2)
    assert actual == {
        (channel_a, channel_b): (about(len(a | b)), about(len(a & b), scale=len(a | b)))
        for channel_a, a in audiences.items()
        for channel_b, b in audiences.items()
        if channel_a < channel_b
    }
    assert all(
        0 <= intersection_size <= union_size
        for union_size, intersection_size in actual.values()
    )
