"""A single streaming job that monitors logins, orders and receipts for alerts."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.payments import MATCHED
from storepulse.functions.durations import Duration
from storepulse.operators.patterns import TIMEOUT
from storepulse.sources.feeds import LOGINS, ORDERS, RECEIPTS
from storepulse.streaming.intake import Arrival
from storepulse.streaming.job import DEFAULT_LATENESS, StreamJob
from storepulse.streaming.logins import burst_pattern, consecutive_pattern
from storepulse.streaming.orders import timeout_pattern
from storepulse.streaming.payments import as_one_table, one_to_one_pattern

# Every alert has a label and its event's sequence number and timestamp. Other fields vary by label.
ALERT_SCHEMA = (
    "label string, seq bigint, ts timestamp, user_id bigint, ip string, failures bigint, "
    "previous_seq bigint, order_id bigint, event_type string, tx_id string, pay_channel string"
)


def live_alerts_job(
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    output: str,
    burst_wait: Duration = "2 seconds",
    consecutive_wait: Duration = "2 seconds",
    order_wait: Duration = "15 seconds",
    payment_wait: Duration = "5 seconds",
    receipt_wait: Duration = "3 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish each alert to the output for its ``label`` as soon as its wait period expires.

    The labels are ``burst``, ``consecutive``, ``timeout``, ``no_receipt`` and ``no_payment``. Each
    uses the watermarks of its own inputs, so an idle feed does not delay unrelated alerts.
    The ``batch`` column of the results identifies the micro-batch that emitted each alert.
    """
    job = StreamJob(
        {LOGINS: logins, ORDERS: orders, RECEIPTS: receipts}, output, lateness
    )
    burst = burst_pattern(burst_wait)
    consecutive = consecutive_pattern(consecutive_wait)
    timeout = timeout_pattern(order_wait)
    matching = one_to_one_pattern(payment_wait, receipt_wait)
    empty_df = job.spark.createDataFrame([], ALERT_SCHEMA).limit(0)

    def publish_alerts(
        login_batch: Arrival, order_batch: Arrival, receipt_batch: Arrival
    ) -> None:
        rules = [
            (burst, login_batch, lambda df: df.withColumn("label", F.lit("burst"))),
            (
                consecutive,
                login_batch,
                lambda df: df.withColumn("label", F.lit("consecutive")),
            ),
            (timeout, order_batch, _build_timeout_alerts),
            (
                matching,
                Arrival.merged([order_batch, receipt_batch], as_one_table),
                _build_unmatched_alerts,
            ),
        ]
        alert_dfs = [
            build_alerts(result_df)
            for pattern, arrival, build_alerts in rules
            if (result_df := pattern.decide(job.tables, arrival)) is not None
        ]
        if alert_dfs:
            union = partial(DataFrame.unionByName, allowMissingColumns=True)
            job.publish(
                reduce(union, alert_dfs, empty_df), login_batch.batch, split_by="label"
            )

    job.for_each_arrival(publish_alerts)
    return job.with_results(partial(job.published, lambda: empty_df, batch=True))


def _build_timeout_alerts(verdicts: DataFrame) -> DataFrame:
    timed_out_df = verdicts.filter(F.col("status") == TIMEOUT)
    return timed_out_df.withColumnsRenamed({"status": "label", "create_ts": "ts"})


def _build_unmatched_alerts(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") != MATCHED).select(
        F.col("status").alias("label"),
        F.coalesce("pay_seq", "receipt_seq").alias("seq"),
        F.coalesce("pay_ts", "receipt_ts").alias("ts"),
        "order_id",
        "event_type",
        "tx_id",
        "pay_channel",
    )
