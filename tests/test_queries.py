"""Compare every query that has an exact expected result with its reference SQL."""

import pytest

from storepulse.operators.sequences import CHUNK_ROWS_CONFIG_KEY
from storepulse.queries import (
    alerts,
    history,
    items,
    journeys,
    loads,
    logins,
    marketing,
    models,
    monitoring,
    orders,
    payments,
    traffic,
)
from tests.support import assert_matches_sql, session_settings, run_cases_concurrently

BATCH_QUERIES = {
    history.backfill_all_analyses: history.BACKFILL_ROW_COUNTS_SQL,
    items.hot_items: items.HOT_ITEMS_SQL,
    items.item_window_counts: items.ITEM_WINDOW_COUNTS_SQL,
    items.hot_items_report: items.HOT_ITEMS_REPORT_SQL,
    items.hot_items_by_category: items.HOT_ITEMS_BY_CATEGORY_SQL,
    items.hot_items_by_visitors: items.HOT_ITEMS_BY_VISITORS_SQL,
    items.leaderboard_stints: items.LEADERBOARD_STINTS_SQL,
    items.rising_items: items.RISING_ITEMS_SQL,
    items.view_flood_users: items.VIEW_FLOOD_USERS_SQL,
    journeys.user_sessions: journeys.USER_SESSIONS_SQL,
    journeys.behavior_transitions: journeys.BEHAVIOR_TRANSITIONS_SQL,
    journeys.next_viewed_items: journeys.NEXT_VIEWED_ITEMS_SQL,
    journeys.purchase_funnel: journeys.PURCHASE_FUNNEL_SQL,
    journeys.signup_timeouts: journeys.SIGNUP_TIMEOUTS_SQL,
    loads.behavior_log_ingest: loads.BEHAVIOR_LOG_INGEST_SQL,
    loads.order_log_ingest: loads.ORDER_LOG_INGEST_SQL,
    loads.receipt_log_ingest: loads.RECEIPT_LOG_INGEST_SQL,
    loads.access_log_ingest: loads.REQUESTS_SQL,
    loads.rejected_lines: loads.REJECTED_LINES_SQL,
    loads.strict_file_load: loads.STRICT_FILE_LOAD_SQL,
    logins.login_failure_bursts: logins.LOGIN_FAILURE_BURSTS_SQL,
    logins.consecutive_login_failures: logins.CONSECUTIVE_LOGIN_FAILURES_SQL,
    logins.login_failure_streaks: logins.LOGIN_FAILURE_STREAKS_SQL,
    logins.password_spray_addresses: logins.PASSWORD_SPRAY_ADDRESSES_SQL,
    logins.purchases_after_alert: logins.PURCHASES_AFTER_ALERT_SQL,
    logins.alert_rule_scorecard: logins.ALERT_RULE_SCORECARD_SQL,
    marketing.channel_counts: marketing.CHANNEL_COUNTS_SQL,
    marketing.channel_funnel: marketing.CHANNEL_FUNNEL_SQL,
    marketing.install_attribution: marketing.INSTALL_ATTRIBUTION_SQL,
    marketing.installed_base: marketing.INSTALLED_BASE_SQL,
    monitoring.event_quality_report: monitoring.EVENT_QUALITY_REPORT_SQL,
    monitoring.disorder_profile: monitoring.DISORDER_PROFILE_SQL,
    monitoring.feed_silences: monitoring.FEED_SILENCES_SQL,
    monitoring.late_page_views: monitoring.LATE_PAGE_VIEWS_SQL,
    monitoring.hourly_operations_board: monitoring.HOURLY_OPERATIONS_BOARD_SQL,
    orders.order_timeouts: orders.ORDER_TIMEOUTS_SQL,
    orders.order_verdict_corrections: orders.VERDICT_CORRECTIONS_SQL,
    orders.order_timeout_rates: orders.ORDER_TIMEOUT_RATES_SQL,
    orders.pay_delay_percentiles: orders.PAY_DELAY_PERCENTILES_SQL,
    orders.order_settlement: orders.ORDER_SETTLEMENT_SQL,
    orders.order_lifecycle_violations: orders.ORDER_LIFECYCLE_VIOLATIONS_SQL,
    orders.order_state_upsert: orders.ORDER_STATES_SQL,
    payments.match_payments: payments.MATCH_PAYMENTS_SQL,
    payments.reconcile_interval: payments.RECONCILE_INTERVAL_SQL,
    payments.transaction_timeline: payments.TRANSACTION_TIMELINE_SQL,
    payments.reconcile_payments: payments.RECONCILE_PAYMENTS_SQL,
    payments.reconciliation_summary: payments.RECONCILIATION_SUMMARY_SQL,
    payments.payments_without_receipt: payments.PAYMENTS_WITHOUT_RECEIPT_SQL,
    payments.receipts_without_payment: payments.RECEIPTS_WITHOUT_PAYMENT_SQL,
    payments.match_tolerance_sweep: payments.MATCH_TOLERANCE_SWEEP_SQL,
    payments.duplicate_payments: payments.DUPLICATE_PAYMENTS_SQL,
    payments.open_transactions_daily: payments.OPEN_TRANSACTIONS_SQL,
    traffic.page_views: traffic.PAGE_VIEWS_SQL,
    traffic.unique_visitors: traffic.UNIQUE_VISITORS_SQL,
    traffic.bitmap_visitors: traffic.BITMAP_VISITORS_SQL,
    traffic.bitmap_size_sweep: traffic.BITMAP_SIZE_SWEEP_SQL,
    traffic.running_unique_visitors: traffic.RUNNING_UNIQUE_VISITORS_SQL,
    traffic.sliding_unique_visitors: traffic.SLIDING_UNIQUE_VISITORS_SQL,
    traffic.traffic_rollup: traffic.TRAFFIC_ROLLUP_SQL,
    traffic.visitor_retention: traffic.VISITOR_RETENTION_SQL,
    traffic.crawler_accounts: traffic.CRAWLER_ACCOUNTS_SQL,
    traffic.hourly_traffic_upsert: traffic.HOURLY_TRAFFIC_SQL,
}
STREAMING_QUERIES = {
    alerts.live_alerts_job: alerts.ALERTS_BY_DELIVERY_SQL,
    items.stream_progress_ledger: items.PROGRESS_BY_DELIVERY_SQL,
    items.hot_pages: items.HOT_PAGES_SQL,
    items.hot_items_job: items.HOT_ITEMS_IN_LOG_SQL,
    journeys.user_sessions_stream: journeys.USER_SESSIONS_SQL,
    journeys.abandoned_carts_stream: journeys.CART_OUTCOMES_SQL,
    logins.login_bursts_job: logins.LOGIN_FAILURE_BURSTS_SQL,
    logins.consecutive_failures_job: logins.CONSECUTIVE_LOGIN_FAILURES_SQL,
    logins.takeover_alerts_stream: logins.TAKEOVER_ALERTS_SQL,
    marketing.channel_counts_job: marketing.CHANNEL_COUNTS_SQL,
    models.login_anomaly_scores: models.LOGIN_ANOMALY_SCORES_SQL,
    monitoring.behavior_dedup_stream: monitoring.DISTINCT_BEHAVIOR_SQL,
    orders.order_timeouts_job: orders.ORDER_TIMEOUTS_SQL,
    orders.order_outcomes_stream: orders.ORDER_OUTCOMES_SQL,
    payments.match_payments_job: payments.MATCH_PAYMENTS_IN_LOGS_SQL,
    payments.reconcile_interval_stream: payments.RECONCILE_INTERVAL_SQL,
    payments.reconcile_payments_job: payments.RECONCILE_PAYMENTS_IN_LOGS_SQL,
    traffic.page_views_job: traffic.PAGE_VIEWS_IN_LOG_SQL,
    traffic.unique_visitors_job: traffic.UNIQUE_VISITORS_IN_LOG_SQL,
    traffic.bitmap_visitors_job: traffic.BITMAP_VISITORS_IN_LOG_SQL,
    traffic.live_visitors_stream: traffic.VISITORS_AND_LAST_VIEW_SQL,
    traffic.traffic_board_stream: traffic.TRAFFIC_BOARD_SQL,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries)


def compared_with_sql(request, spark, data_dir):
    def check_query(query):
        reference_sql = (BATCH_QUERIES | STREAMING_QUERIES)[query]
        return assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)

    return run_cases_concurrently(request, "query", check_query)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with session_settings(spark, {CHUNK_ROWS_CONFIG_KEY: "3"}):
        return compared_with_sql(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compared_with_sql(request, spark, empty_dir)


@pytest.fixture(scope="module")
def on_shop_data(request, spark, small_dir):
    return compared_with_sql(request, spark, small_dir)


@parametrize_queries(BATCH_QUERIES)
def test_batch_query_on_edge_cases_with_hot_keys(on_odd_rows, query):
    assert on_odd_rows[query].result() > 0


@parametrize_queries(BATCH_QUERIES | STREAMING_QUERIES)
def test_query_on_empty_tables(on_empty_tables, query):
    on_empty_tables[query].result()


@parametrize_queries(STREAMING_QUERIES)
def test_streaming_query_on_shop_data(on_shop_data, query):
    assert on_shop_data[query].result() > 0
