"""Queries on the order lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.analyses import orders
from storepulse.analyses.monitoring import drop_late_events
from storepulse.plans.order_state import OrderStates
from storepulse.plans.verdict_repair import VERDICTS_TABLE, repair_verdicts
from storepulse.sources.deliveries import split_into_deliveries
from storepulse.sources.feeds import ORDERS, RECEIPTS
from storepulse.storage.scratch import scratch_folder
from storepulse.storage.tables import TableStore
from storepulse.streaming import orders as jobs
from storepulse.streaming.replay import replay

_ORDER_EVENTS_SQL = """
SELECT *, epoch_ms(epoch_s * 1000) AS ts
FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
"""
_CREATION_STATUS_SQL = f"""
SELECT seq, order_id, ts AS create_ts,
       CASE WHEN coalesce(lead(epoch_s) OVER history - epoch_s >= 15, true) THEN 'timeout'
            WHEN lead(event_type) OVER history = 'pay' THEN 'success'
            ELSE 'interrupted' END AS status
FROM ({_ORDER_EVENTS_SQL}) WINDOW history AS (PARTITION BY order_id ORDER BY epoch_s, seq)
QUALIFY event_type = 'create'
"""
_FIRST_PAYMENTS_SQL = f"""
SELECT created.order_id, create_ts, pay.ts AS pay_ts, pay.tx_id
FROM (SELECT order_id, min(ts) AS create_ts FROM ({_ORDER_EVENTS_SQL})
      WHERE event_type = 'create' GROUP BY ALL) AS created
LEFT JOIN ({_ORDER_EVENTS_SQL}) AS pay
  ON pay.order_id = created.order_id AND pay.event_type = 'pay' AND pay.ts >= create_ts
QUALIFY row_number() OVER (PARTITION BY created.order_id ORDER BY pay.ts, pay.seq) = 1
"""


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each created order was paid within 15 seconds or timed out."""
    return orders.order_timeouts(ORDERS.load(spark, data_dir))


def order_timeouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events, sending paid and timed-out orders to separate outputs."""
    return replay(spark, data_dir, jobs.order_timeouts_job, ORDERS)


ORDER_TIMEOUTS_SQL = (
    f"SELECT * FROM ({_CREATION_STATUS_SQL}) WHERE status <> 'interrupted'"
)


def order_verdict_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order statuses computed without late events, then reconcile with the full history."""
    order_events = ORDERS.load(spark, data_dir)
    store = TableStore(spark, scratch_folder(spark, "repair"))
    with store.step():
        store.replace(
            VERDICTS_TABLE, orders.order_timeouts(drop_late_events(order_events))
        )
    return repair_verdicts(order_events, store.root)


VERDICT_CORRECTIONS_SQL = f"""
WITH in_time AS (FROM order_events QUALIFY epoch_s >= max(epoch_s) OVER (ORDER BY seq))
SELECT seq, order_id, create_ts, live.status AS live_status, final.status AS final_status,
       CASE WHEN live_status IS NULL THEN 'add' WHEN final_status IS NULL THEN 'withdraw'
            ELSE 'replace' END AS action
FROM ({ORDER_TIMEOUTS_SQL.replace("order_events", "in_time")}) AS live
FULL JOIN ({ORDER_TIMEOUTS_SQL}) AS final USING (seq, order_id, create_ts)
WHERE live_status IS DISTINCT FROM final_status
"""


def order_timeout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly timeout rate of created orders."""
    return orders.order_timeout_rates(ORDERS.load(spark, data_dir))


ORDER_TIMEOUT_RATES_SQL = f"""
SELECT date_trunc('hour', create_ts) AS window_start, count(*) AS creates,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'timeout') AS timeouts,
       count(*) FILTER (status = 'interrupted') AS interrupted, timeouts / creates AS timeout_rate
FROM ({_CREATION_STATUS_SQL}) GROUP BY 1
"""


def pay_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly payment delay percentiles to help choose the payment timeout."""
    return orders.pay_delay_percentiles(ORDERS.load(spark, data_dir))


PAY_DELAY_PERCENTILES_SQL = f"""
SELECT window_start, n AS paid_orders, delays[(n * 50 + 99) // 100] AS p50_s,
       delays[(n * 90 + 99) // 100] AS p90_s, delays[(n * 99 + 99) // 100] AS p99_s,
       delays[n] AS max_s
FROM (SELECT date_trunc('hour', create_ts) AS window_start, count(*) AS n,
             list_sort(list(date_diff('second', create_ts, pay_ts))) AS delays
      FROM ({_FIRST_PAYMENTS_SQL}) WHERE pay_ts IS NOT NULL GROUP BY 1)
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its first payment and provider receipt to get its settlement status."""
    return orders.order_settlement(
        ORDERS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)
    )


ORDER_SETTLEMENT_SQL = f"""
SELECT paid.*, coalesce(pay_ts < create_ts + INTERVAL 15 SECOND, false) AS paid_in_time,
       epoch_ms(receipt.epoch_s * 1000) AS receipt_ts, pay_channel,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN receipt_ts IS NULL THEN 'no_receipt'
            ELSE 'settled' END AS status
FROM ({_FIRST_PAYMENTS_SQL}) AS paid
LEFT JOIN receipt_events AS receipt
  ON receipt.tx_id = nullif(paid.tx_id, '') AND receipt.epoch_s - epoch(pay_ts) BETWEEN -3 AND 5
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY receipt.epoch_s, receipt.seq) = 1
"""


def order_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid order events: before creation, after cancellation, or refunds with no payment."""
    return orders.order_lifecycle_violations(ORDERS.load(spark, data_dir))


ORDER_LIFECYCLE_VIOLATIONS_SQL = f"""
SELECT seq, order_id, event_type, ts,
       CASE WHEN 'create' NOT IN so_far THEN 'before_create'
            WHEN event_type = 'refund' AND 'pay' NOT IN so_far THEN 'refund_without_pay'
            WHEN event_type IN ('pay', 'modify') AND 'cancel' IN so_far THEN 'after_cancel'
       END AS violation
FROM (SELECT *, list(coalesce(event_type, '')) OVER (PARTITION BY order_id ORDER BY ts, seq) so_far
      FROM ({_ORDER_EVENTS_SQL}))
WHERE event_type IN ('pay', 'modify', 'cancel', 'refund') AND violation IS NOT NULL
"""


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current order states by upserting the order events in three batches."""
    states = OrderStates(spark, scratch_folder(spark, "order-states"))
    for batch in split_into_deliveries(ORDERS.load(spark, data_dir), "seq", 3):
        states.apply(batch)
    return states.read()


ORDER_STATES_SQL = f"""
SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
       min(ts) FILTER (event_type = 'pay') AS pay_ts,
       first(tx_id ORDER BY ts, seq) FILTER (event_type = 'pay') AS tx_id,
       last(event_type ORDER BY ts, seq) AS last_event_type, max(ts) AS last_ts, count(*) AS events
FROM ({_ORDER_EVENTS_SQL}) GROUP BY order_id
"""


def order_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order events and maintain one status per order, updated on late payments."""
    return replay(spark, data_dir, jobs.order_outcomes_job, ORDERS)


ORDER_OUTCOMES_SQL = f"""
SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
       min(ts) FILTER (event_type = 'pay') AS pay_ts,
       CASE WHEN create_ts IS NULL THEN 'pay_without_create' WHEN pay_ts IS NULL THEN 'timeout'
            WHEN pay_ts < create_ts + INTERVAL 15 SECOND THEN 'paid' ELSE 'paid_late' END AS status
FROM ({_ORDER_EVENTS_SQL}) WHERE event_type IN ('create', 'pay') GROUP BY order_id
"""
