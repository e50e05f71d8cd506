"""Query that measures the alert latency of a streaming job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.queries import logins, orders, payments
from storepulse.sources.deliveries import DELIVERY_COLUMN, delivery_number
from storepulse.sources.feeds import LOGINS, ORDERS, RECEIPTS
from storepulse.storage.appends import BATCH_COLUMN
from storepulse.streaming import alerts
from storepulse.streaming.replay import deliver, load_source_table

NUM_DELIVERIES = 8


def live_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three feeds in eight equal-duration deliveries; report which one emitted each alert.

    Alerts emitted only at the end of input get delivery number 9.
    """
    tables = {
        feed: load_source_table(spark, data_dir, feed)
        for feed in (LOGINS, ORDERS, RECEIPTS)
    }
    event_times = reduce(
        DataFrame.union, (table.select("epoch_s") for table in tables.values())
    )
    min_ts, max_ts = (
        ts or 0 for ts in event_times.agg(F.min("epoch_s"), F.max("epoch_s")).first()
    )
    boundaries = [
        min_ts - (min_ts - max_ts - 1) * i // NUM_DELIVERIES
        for i in range(1, NUM_DELIVERIES)
    ]
    delivery_id = delivery_number(F.col("epoch_s"), boundaries)
    job = deliver(
        lambda *args: alerts.live_alerts_job(*args, lateness="0 seconds"),
        {
            feed: table.withColumn(DELIVERY_COLUMN, delivery_id)
            for feed, table in tables.items()
        },
        NUM_DELIVERIES,
        ends_with=NUM_DELIVERIES + 1,
    )
    published_in = (F.col(BATCH_COLUMN) + 1).alias("published_in")
    return job.results().select("label", "seq", "ts", published_in)


ALERTS_BY_DELIVERY_SQL = f"""
WITH times AS (
    SELECT 'logins' AS feed, epoch_s FROM login_events
    UNION ALL SELECT 'orders', epoch_s FROM order_events
    UNION ALL SELECT 'receipts', epoch_s FROM receipt_events
), ticks AS (
    SELECT DISTINCT feed, epoch_s, 1 + 8 * (epoch_s - min(epoch_s) OVER ())
           // (max(epoch_s) OVER () - min(epoch_s) OVER () + 1) AS delivery
    FROM times WHERE epoch_s IS NOT NULL
), waits AS (
    SELECT 'burst' AS label, seq, ts, 2 AS wait, 'logins' AS feed
    FROM ({logins.LOGIN_FAILURE_BURSTS_SQL})
    UNION ALL SELECT 'consecutive', seq, ts, 0, 'logins'
    FROM ({logins.CONSECUTIVE_LOGIN_FAILURES_SQL})
    UNION ALL SELECT status, seq, create_ts, 15, 'orders'
    FROM ({orders.ORDER_TIMEOUTS_SQL}) WHERE status = 'timeout'
    UNION ALL SELECT status, coalesce(pay_seq, receipt_seq), coalesce(pay_ts, receipt_ts), 5,
                     unnest(['orders', 'receipts'])
    FROM ({payments.RECONCILE_PAYMENTS_SQL}) WHERE status <> 'matched'
)
SELECT label, seq, ts, max(coalesce(delivery, 9))::INT AS published_in
FROM (SELECT *, epoch(ts)::BIGINT + wait AS over_at FROM waits) AS waiting
ASOF LEFT JOIN ticks ON waiting.feed = ticks.feed AND over_at < ticks.epoch_s
GROUP BY ALL
"""
