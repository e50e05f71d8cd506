"""Streaming jobs that match payments with receipts.

Each input has its own watermark and the job uses the minimum, so no matches are lost when one
stream runs ahead of the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses import payments as analyses
from storepulse.analyses.payments import (
    MATCHED,
    PAYMENT,
    RECEIPT,
    payments,
    timestamped_receipts,
)
from storepulse.functions.durations import Duration, non_negative_micros
from storepulse.operators.matching import interval_bounds, interval_join
from storepulse.sources.feeds import ORDERS, RECEIPTS
from storepulse.sources.logs import ORDER_LOG, RECEIPT_LOG
from storepulse.storage.scratch import materialize
from storepulse.storage.tables import TableStore
from storepulse.streaming.job import DEFAULT_LATENESS, StreamJob
from storepulse.streaming.settled import Pattern, SettledInterval, publish_settled

_MATCHED_EVENTS_TABLE = "taken_partners"


class OneToOnePattern(Pattern):
    """One-to-one matching that finalizes each pair in the interval of its earlier event.

    If the later event falls beyond that interval, it is recorded as matched and excluded from
    subsequent intervals until its own has been processed. No other matching state carries over,
    however long a transaction id keeps alternating between payments and receipts.
    """

    def judge(self, tables: TableStore, interval: SettledInterval) -> DataFrame:
        unmatched = interval.events
        if (already_matched := tables.read(_MATCHED_EVENTS_TABLE)) is not None:
            unmatched = unmatched.join(
                already_matched, already_matched.columns, "left_anti"
            )
        outcomes = materialize(
            self.analysis(unmatched).filter(interval.holds(self.anchor)), "outcomes"
        )
        matched = tables.extended(_MATCHED_EVENTS_TABLE, _get_matched_events(outcomes))
        tables.replace(
            _MATCHED_EVENTS_TABLE, matched.filter(F.unix_micros("ts") >= interval.end)
        )
        return outcomes


def one_to_one_pattern(payment_wait: Duration, receipt_wait: Duration) -> Pattern:
    return OneToOnePattern(
        "pairing",
        lambda events: analyses.reconcile_payments(
            *_split_payments_and_receipts(events), payment_wait, receipt_wait
        ),
        anchor=F.least("pay_ts", "receipt_ts"),
        after=max(map(non_negative_micros, (payment_wait, receipt_wait))),
    )


def match_payments_job(
    order_lines: DataFrame,
    receipt_lines: DataFrame,
    output: str,
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
    immediate: bool = False,
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish each matching payment-receipt pair in the logs once the payment's time has settled.

    With ``immediate``, a stream-stream join publishes a pair as soon as both events have arrived.
    This lowers latency but is prone to skew: a burst of events with the same id within a few
    seconds lands in a single task.
    """
    lower_micros, upper_micros = interval_bounds(lower, upper)
    job = StreamJob(
        {ORDER_LOG: order_lines, RECEIPT_LOG: receipt_lines}, output, lateness
    )
    if immediate:
        payment_stream = job.clocked(payments(ORDER_LOG.events(order_lines)))
        receipt_stream = job.clocked(
            timestamped_receipts(RECEIPT_LOG.events(receipt_lines))
        )
        pairs = interval_join(payment_stream, receipt_stream, "tx_id", lower, upper)
        return job.append_results(pairs.select(*analyses.pair_columns()), F.col("ts"))
    pattern = Pattern(
        "matching",
        lambda events: analyses.match_payments(
            *_split_payments_and_receipts(events), lower, upper
        ),
        anchor="pay_ts",
        before=max(-lower_micros, 0),
        after=max(upper_micros, 0),
    )
    return publish_settled(job, pattern, as_one_table)


def reconcile_interval_job(
    orders: DataFrame,
    receipts: DataFrame,
    output: str,
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish all matching pairs and unmatched events, split by status."""
    max_offset = max(map(abs, interval_bounds(lower, upper)))
    job = StreamJob({ORDERS: orders, RECEIPTS: receipts}, output, lateness)
    pattern = Pattern(
        "reconciling",
        lambda events: analyses.reconcile_interval(
            *_split_payments_and_receipts(events), lower, upper
        ),
        anchor=F.coalesce("pay_ts", "receipt_ts"),
        before=max_offset,
        after=max_offset,
    )
    return publish_settled(job, pattern, as_one_table, split_by="status")


def reconcile_payments_job(
    order_lines: DataFrame,
    receipt_lines: DataFrame,
    output: str,
    payment_wait: Duration = "5 seconds",
    receipt_wait: Duration = "3 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Match the logs' payments and receipts one to one, with one output for each status."""
    job = StreamJob(
        {ORDER_LOG: order_lines, RECEIPT_LOG: receipt_lines}, output, lateness
    )
    pattern = one_to_one_pattern(payment_wait, receipt_wait)
    return publish_settled(job, pattern, as_one_table, split_by="status")


def as_one_table(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union the payments and timestamped receipts, tagging each row with its ``side``."""
    payments_df = payments(orders).withColumn("side", F.lit(PAYMENT))
    receipts_df = timestamped_receipts(receipts).withColumn("side", F.lit(RECEIPT))
    return payments_df.unionByName(receipts_df, allowMissingColumns=True)


def _split_payments_and_receipts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    return events.filter(F.col("side") == PAYMENT), events.filter(
        F.col("side") == RECEIPT
    )


def _get_matched_events(outcomes: DataFrame) -> DataFrame:
    """Unpivot matched pairs into one row per event, keyed by id, side, ``seq`` and timestamp."""
    payment_columns = F.lit(PAYMENT), "pay_seq", "pay_ts"
    receipt_columns = F.lit(RECEIPT), "receipt_seq", "receipt_ts"
    unpivoted = F.stack(F.lit(2), *payment_columns, *receipt_columns).alias(
        "side", "seq", "ts"
    )
    return outcomes.filter(F.col("status") == MATCHED).select("tx_id", unpivoted)
