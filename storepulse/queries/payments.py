"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.analyses import payments
from storepulse.plans.ledger import TransactionLedger
from storepulse.queries.loads import with_log_sources
from storepulse.sources.feeds import ORDERS, RECEIPTS
from storepulse.sources.logs import ORDER_LOG, RECEIPT_LOG
from storepulse.storage.scratch import scratch_folder
from storepulse.streaming import payments as jobs
from storepulse.streaming.replay import replay

PAYMENT_RECEIPT_CTES_SQL = """
payments AS (
    SELECT seq AS pay_seq, tx_id, order_id, event_type, epoch_s AS pay_s,
           epoch_ms(epoch_s * 1000) AS pay_ts
    FROM order_events WHERE tx_id <> '' AND epoch_s IS NOT NULL
), receipts AS (
    SELECT seq AS receipt_seq, tx_id, pay_channel, epoch_s AS receipt_s,
           epoch_ms(epoch_s * 1000) AS receipt_ts
    FROM receipt_events WHERE epoch_s IS NOT NULL
)
"""
_MATCH_CONDITION_SQL = (
    "payments.tx_id = receipts.tx_id AND receipt_s - pay_s BETWEEN -3 AND 5"
)
_OUTCOME_COLUMNS_SQL = """
pay_seq, receipt_seq, coalesce(payments.tx_id, receipts.tx_id) AS tx_id, order_id, event_type,
pay_ts, pay_channel, receipt_ts,
CASE WHEN receipt_seq IS NULL THEN 'no_receipt' WHEN pay_seq IS NULL THEN 'no_payment'
     ELSE 'matched' END AS status
"""


def _load_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return ORDERS.load(spark, data_dir), RECEIPTS.load(spark, data_dir)


def match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment on ``tx_id`` to receipts from three seconds before to five after it."""
    return payments.match_payments(*_load_feeds(spark, data_dir))


MATCH_PAYMENTS_SQL = f"""
WITH {PAYMENT_RECEIPT_CTES_SQL}
SELECT pay_seq, receipt_seq, payments.tx_id, order_id, event_type, pay_ts, pay_channel, receipt_ts
FROM payments JOIN receipts ON {_MATCH_CONDITION_SQL}
"""


def match_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order and receipt logs and publish all matching payment-receipt pairs."""
    return replay(spark, data_dir, jobs.match_payments_job, ORDER_LOG, RECEIPT_LOG)


MATCH_PAYMENTS_IN_LOGS_SQL = with_log_sources(
    MATCH_PAYMENTS_SQL, ORDER_LOG, RECEIPT_LOG
)


def reconcile_interval(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all matched pairs and unmatched events to ``output``, partitioned by status."""
    outcomes = payments.reconcile_interval(*_load_feeds(spark, data_dir))
    output = output or f"{scratch_folder(spark, 'reconciliation')}/outcomes"
    outcomes.write.partitionBy("status").parquet(output)
    return spark.read.schema(outcomes.schema).parquet(output)


def reconcile_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and receipts, and publish all matched pairs and unmatched events."""
    return replay(spark, data_dir, jobs.reconcile_interval_job, ORDERS, RECEIPTS)


RECONCILE_INTERVAL_SQL = f"""
WITH {PAYMENT_RECEIPT_CTES_SQL} SELECT {_OUTCOME_COLUMNS_SQL} FROM payments FULL JOIN receipts ON {_MATCH_CONDITION_SQL}
"""


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chronological audit trail of payments and receipts for each transaction ID."""
    return payments.transaction_timeline(*_load_feeds(spark, data_dir))


TRANSACTION_TIMELINE_SQL = """
SELECT side, seq, tx_id, epoch_ms(epoch_s * 1000) AS ts, order_id, pay_channel,
       row_number() OVER history AS step_no, epoch_s - lag(epoch_s) OVER history AS gap_s
FROM (SELECT 'payment' AS side, * FROM order_events
      UNION ALL BY NAME SELECT 'receipt' AS side, * FROM receipt_events)
WHERE tx_id <> '' AND epoch_s IS NOT NULL
WINDOW history AS (PARTITION BY tx_id ORDER BY epoch_s, side, seq)
"""


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments and receipts one-to-one, and report unmatched records from both sides."""
    return payments.reconcile_payments(*_load_feeds(spark, data_dir))


RECONCILE_PAYMENTS_SQL = f"""
WITH RECURSIVE {PAYMENT_RECEIPT_CTES_SQL}, steps AS MATERIALIZED ({TRANSACTION_TIMELINE_SQL}),
walk AS (
    SELECT tx_id, step_no, side, seq, NULL::BIGINT AS partner FROM steps WHERE step_no = 1
    UNION ALL
    SELECT steps.tx_id, steps.step_no, steps.side, steps.seq,
           if(walk.partner IS NULL AND walk.side <> steps.side
              AND gap_s <= if(walk.side = 'payment', 5, 3), walk.seq, NULL)
    FROM walk JOIN steps ON steps.tx_id = walk.tx_id AND steps.step_no = walk.step_no + 1
), pairs AS (
    SELECT if(side = 'payment', seq, partner) AS paid,
           if(side = 'receipt', seq, partner) AS received
    FROM walk WHERE partner IS NOT NULL
)
SELECT {_OUTCOME_COLUMNS_SQL}
FROM payments LEFT JOIN pairs ON paid = pay_seq FULL JOIN receipts ON received = receipt_seq
"""


def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs, match one-to-one, and write matched and unmatched records separately."""
    return replay(spark, data_dir, jobs.reconcile_payments_job, ORDER_LOG, RECEIPT_LOG)


RECONCILE_PAYMENTS_IN_LOGS_SQL = with_log_sources(
    RECONCILE_PAYMENTS_SQL, ORDER_LOG, RECEIPT_LOG
)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize one-to-one match outcomes and mean receipt lag per day and payment channel."""
    return payments.reconciliation_summary(reconcile_payments(spark, data_dir))


RECONCILIATION_SUMMARY_SQL = f"""
SELECT coalesce(pay_ts, receipt_ts)::DATE AS event_date, pay_channel, status, count(*) AS outcomes,
       avg(date_diff('second', pay_ts, receipt_ts)) AS mean_lag_s
FROM ({RECONCILE_PAYMENTS_SQL}) GROUP BY ALL
"""


def payments_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no receipt in the match window, and the nearest receipt's lag if any."""
    return payments.payments_without_receipt(*_load_feeds(spark, data_dir))


PAYMENTS_WITHOUT_RECEIPT_SQL = f"""
WITH {PAYMENT_RECEIPT_CTES_SQL}, alone AS (FROM payments ANTI JOIN receipts ON {_MATCH_CONDITION_SQL})
SELECT pay_seq, order_id, tx_id, pay_ts, receipt_s - pay_s AS nearest_lag_s
FROM alone LEFT JOIN receipts USING (tx_id)
QUALIFY row_number() OVER (PARTITION BY pay_seq ORDER BY abs(nearest_lag_s), receipt_s) = 1
"""


def receipts_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no payment in the match window, each with its most likely order."""
    return payments.receipts_without_payment(*_load_feeds(spark, data_dir))


RECEIPTS_WITHOUT_PAYMENT_SQL = f"""
WITH {PAYMENT_RECEIPT_CTES_SQL}, alone AS (FROM receipts ANTI JOIN payments ON {_MATCH_CONDITION_SQL})
SELECT receipt_seq, tx_id, pay_channel, receipt_ts,
       pay_seq AS nearest_pay_seq, order_id AS nearest_order_id
FROM alone LEFT JOIN payments USING (tx_id)
QUALIFY 1 = row_number()
    OVER (PARTITION BY receipt_seq ORDER BY abs(receipt_s - pay_s), pay_s, pay_seq)
"""


def match_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that would match a receipt under different time tolerances."""
    return payments.match_tolerance_sweep(*_load_feeds(spark, data_dir))


MATCH_TOLERANCE_SWEEP_SQL = f"""
WITH {PAYMENT_RECEIPT_CTES_SQL},
lags AS (SELECT pay_seq, receipt_s - pay_s AS lag FROM payments JOIN receipts USING (tx_id)),
trials AS (
    FROM unnest([0, 3, 10, 60]) AS lower(before_s),
         unnest([5, 15, 60, 900, 86400]) AS upper(after_s),
         (SELECT count(*) AS payments FROM payments)
)
SELECT trials.*, count(DISTINCT pay_seq) AS matched_payments,
       matched_payments / nullif(payments, 0) AS match_rate
FROM trials LEFT JOIN lags ON lag BETWEEN -before_s AND after_s
GROUP BY before_s, after_s, payments
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged under multiple transaction IDs, and IDs shared by multiple orders."""
    return payments.duplicate_payments(ORDERS.load(spark, data_dir))


DUPLICATE_PAYMENTS_SQL = """
SELECT order_id, tx_id, count(*) AS pay_rows,
       count(*) OVER (PARTITION BY order_id) AS order_tx_count,
       count(*) OVER (PARTITION BY tx_id) AS tx_order_count
FROM order_events WHERE event_type = 'pay' AND order_id IS NOT NULL AND tx_id <> ''
GROUP BY order_id, tx_id
QUALIFY order_tx_count > 1 OR tx_order_count > 1
"""


def open_transactions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily close, carrying transactions forward until they have a payment and receipt."""
    ledger = TransactionLedger(spark, scratch_folder(spark, "ledger"))
    ledger.apply(*_load_feeds(spark, data_dir))
    return ledger.read()


OPEN_TRANSACTIONS_SQL = f"""
WITH steps AS ({TRANSACTION_TIMELINE_SQL})
SELECT close_date, tx_id, if(min(side) = 'payment', 'no_receipt', 'no_payment') AS status,
       min(ts) AS first_ts, (close_date - first_ts::DATE)::INT AS age_days
FROM (SELECT DISTINCT ts::DATE AS close_date FROM steps) JOIN steps ON ts::DATE <= close_date
GROUP BY close_date, tx_id HAVING count(DISTINCT side) = 1
"""


def approx_receipt_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of payment-to-receipt lag per payment channel."""
    return payments.approx_receipt_lag(*_load_feeds(spark, data_dir))
