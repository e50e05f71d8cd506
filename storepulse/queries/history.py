"""Query that backfills all core analyses over the historical data."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.backfill import backfill
from storepulse.queries import items, logins, marketing, orders, payments, traffic
from storepulse.storage.scratch import scratch_folder


def backfill_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the eleven core analyses, and return the row count of each."""
    return backfill(spark, data_dir, scratch_folder(spark, "backfill"))


BACKFILL_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis, count(*) AS row_count FROM ({sql})"
    for name, sql in {
        "hot_items": items.HOT_ITEMS_SQL,
        "page_views": traffic.PAGE_VIEWS_SQL,
        "unique_visitors": traffic.UNIQUE_VISITORS_SQL,
        "bitmap_visitors": traffic.BITMAP_VISITORS_SQL,
        "running_unique_visitors": traffic.RUNNING_UNIQUE_VISITORS_SQL,
        "channel_counts": marketing.CHANNEL_COUNTS_SQL,
        "login_failure_bursts": logins.LOGIN_FAILURE_BURSTS_SQL,
        "consecutive_login_failures": logins.CONSECUTIVE_LOGIN_FAILURES_SQL,
        "order_timeouts": orders.ORDER_TIMEOUTS_SQL,
        "match_payments": payments.MATCH_PAYMENTS_SQL,
        "reconcile_payments": payments.RECONCILE_PAYMENTS_SQL,
    }.items()
)
