"""Reconcile the shop's payments with the receipts reported by payment providers.

A *payment* is an order event with a transaction id, whatever its type. A payment and a receipt
*match* if their ids are equal and the receipt's timestamp is ``lower`` to ``upper`` after the
payment's, both inclusive; ``lower`` is negative because the providers' clocks may run behind.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.orders import is_pay
from storepulse.functions.conditions import all_present, is_non_empty
from storepulse.functions.durations import Duration
from storepulse.functions.times import micros_between, seconds_between, utc_date
from storepulse.operators.asof import asof_join
from storepulse.operators.lookup import lookup
from storepulse.operators.matching import (
    interval_bounds,
    interval_join,
    interval_anti_join,
    pair_one_to_one,
)
from storepulse.operators.sequences import Sequences, previous_row, running_sum
from storepulse.storage.scratch import materialize

PAYMENT = "payment"
RECEIPT = "receipt"
MATCHED = "matched"
NO_RECEIPT = "no_receipt"
NO_PAYMENT = "no_payment"


def payments(orders: DataFrame) -> DataFrame:
    """Return the order events that have a timestamp and a transaction id."""
    payment_events = orders.filter(is_non_empty("tx_id") & all_present("ts"))
    return payment_events.select("seq", "tx_id", "ts", "order_id", "event_type")


def timestamped_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts that have a timestamp, with or without a transaction id."""
    return receipts.filter(all_present("ts")).select(
        "seq", "tx_id", "ts", "pay_channel"
    )


def union_payments_and_receipts(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union the payments and receipts that have a transaction id, labelled by ``side``."""
    payments_df = payments(orders).withColumn("side", F.lit(PAYMENT))
    receipts_df = (
        timestamped_receipts(receipts)
        .filter(is_non_empty("tx_id"))
        .withColumn("side", F.lit(RECEIPT))
    )
    return payments_df.unionByName(receipts_df, allowMissingColumns=True)


def pair_columns() -> list[Column]:
    """Return the columns that flatten the ``left`` (payment) and ``right`` (receipt) structs."""
    return [
        F.col("left.seq").alias("pay_seq"),
        F.col("right.seq").alias("receipt_seq"),
        F.col("tx_id"),
        F.col("left.order_id"),
        F.col("left.event_type"),
        F.col("left.ts").alias("pay_ts"),
        F.col("right.pay_channel"),
        F.col("right.ts").alias("receipt_ts"),
    ]


def match_payments(
    orders: DataFrame,
    receipts: DataFrame,
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
) -> DataFrame:
    """Return all matching payment-receipt pairs. Either side may appear in several pairs."""
    pairs = interval_join(
        payments(orders), timestamped_receipts(receipts), "tx_id", lower, upper
    )
    return pairs.select(*pair_columns())


def reconcile_interval(
    orders: DataFrame,
    receipts: DataFrame,
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
) -> DataFrame:
    """Return all matching pairs plus the unmatched payments and receipts, each with a status."""
    join_args = payments(orders), timestamped_receipts(receipts), "tx_id", lower, upper
    return _classify_pairs(
        interval_join(*join_args).unionByName(interval_anti_join(*join_args))
    )


def reconcile_payments(
    orders: DataFrame,
    receipts: DataFrame,
    payment_wait: Duration = "5 seconds",
    receipt_wait: Duration = "3 seconds",
) -> DataFrame:
    """Match payments and receipts one to one, even when ids repeat, and report unmatched events.

    A payment waits ``payment_wait`` for its receipt and a receipt ``receipt_wait`` for its payment.
    A newer event on the same side replaces the pending one, which then stays unmatched.
    """
    sides = payments(orders), timestamped_receipts(receipts)
    return _classify_pairs(pair_one_to_one(*sides, "tx_id", payment_wait, receipt_wait))


def reconciliation_summary(outcomes: DataFrame) -> DataFrame:
    """Count reconciliation outcomes and compute their mean lag by day, channel and status."""
    event_date = utc_date(F.coalesce("pay_ts", "receipt_ts")).alias("event_date")
    return outcomes.groupBy(event_date, "pay_channel", "status").agg(
        F.count("*").alias("outcomes"),
        F.avg(seconds_between("pay_ts", "receipt_ts")).alias("mean_lag_s"),
    )


def payments_without_receipt(
    orders: DataFrame,
    receipts: DataFrame,
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
) -> DataFrame:
    """Return unmatched payments and the lag to the nearest receipt with the same id, if any."""
    lower_micros, upper_micros = _validate_bounds(lower, upper)
    unmatched = _find_unmatched(
        payments(orders), receipts.select("tx_id", "ts"), lower_micros, upper_micros
    )
    return unmatched.select(
        F.col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        F.col("ts").alias("pay_ts"),
        seconds_between("ts", "nearest.ts").alias("nearest_lag_s"),
    )


def receipts_without_payment(
    orders: DataFrame,
    receipts: DataFrame,
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
) -> DataFrame:
    """Return unmatched receipts and their likely match, the nearest payment with the same id."""
    lower_micros, upper_micros = _validate_bounds(lower, upper)
    payments_df = payments(orders).select("tx_id", "ts", "seq", "order_id")
    return _find_unmatched(
        timestamped_receipts(receipts), payments_df, -upper_micros, -lower_micros
    ).select(
        F.col("seq").alias("receipt_seq"),
        "tx_id",
        "pay_channel",
        F.col("ts").alias("receipt_ts"),
        F.col("nearest.seq").alias("nearest_pay_seq"),
        F.col("nearest.order_id").alias("nearest_order_id"),
    )


def match_tolerance_sweep(
    orders: DataFrame,
    receipts: DataFrame,
    before_s: Sequence[int] = (0, 3, 10, 60),
    after_s: Sequence[int] = (5, 15, 60, 900, 86_400),
) -> DataFrame:
    """Count the payments that would match a receipt under each combination of time bounds.

    Only a payment's nearest receipt on either side matters, so one pass covers all combinations.
    """
    gaps = _with_nearest_events(
        payments(orders), receipts.select("tx_id", "ts")
    ).select(
        seconds_between("before.ts", "ts").alias("behind"),
        seconds_between("ts", "after.ts").alias("ahead"),
    )
    tolerance_stats = [
        F.struct(
            F.lit(before).alias("before_s"),
            F.lit(after).alias("after_s"),
            F.count("*").alias("payments"),
            F.count_if((gaps.behind <= before) | (gaps.ahead <= after)).alias(
                "matched"
            ),
        )
        for before in before_s
        for after in after_s
    ]
    return (
        gaps.agg(F.array(*tolerance_stats).alias("trials"))
        .select(F.inline("trials"))
        .withColumn("match_rate", F.try_divide("matched", "payments"))
        .withColumnRenamed("matched", "matched_payments")
    )


def transaction_timeline(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Number each transaction's payments and receipts in time order, payments first on ties."""
    steps = Sequences.of(
        union_payments_and_receipts(orders, receipts), ["tx_id"], ["ts", "side", "seq"]
    ).scan(step_no=running_sum(F.lit(1)), last=previous_row("ts"))
    gap = seconds_between("last.ts", "ts").alias("gap_s")
    columns = ["side", "seq", "tx_id", "ts", "order_id", "pay_channel", "step_no"]
    return steps.rows.select(*columns, gap)


def duplicate_payments(orders: DataFrame) -> DataFrame:
    """Find orders paid under multiple transaction ids, and ids shared by multiple orders."""
    pay_events = orders.filter(
        is_pay() & all_present("order_id") & is_non_empty("tx_id")
    )
    charges = pay_events.groupBy("order_id", "tx_id").agg(
        F.count("*").alias("pay_rows")
    )
    charges = materialize(charges, "charges")
    count_columns = {"order_id": "order_tx_count", "tx_id": "tx_order_count"}
    flagged = charges
    for key, count_column in count_columns.items():
        duplicate_keys = (
            charges.groupBy(key)
            .agg(F.count("*").alias(count_column))
            .filter(F.col(count_column) > 1)
        )
        flagged = lookup(flagged, duplicate_keys, [key])
    return flagged.filter(F.coalesce(*count_columns.values()).isNotNull()).fillna(
        1, list(count_columns.values())
    )


def approx_receipt_lag(
    orders: DataFrame,
    receipts: DataFrame,
    percentiles: Sequence[int] = (1, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-channel percentiles of the seconds from an id's first payment to first receipt.

    Each is an observed lag whose rank is off by at most ``1 / accuracy`` of the transactions.
    """
    is_payment = F.col("side") == PAYMENT
    first_events = (
        union_payments_and_receipts(orders, receipts)
        .groupBy("tx_id")
        .agg(
            F.min(F.when(is_payment, F.col("ts"))).alias("pay_ts"),
            F.min(F.when(~is_payment, F.struct("ts", "seq", "pay_channel"))).alias(
                "receipt"
            ),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    lags = F.percentile_approx(
        seconds_between("pay_ts", "receipt.ts"), fractions, accuracy
    )
    lag_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "lags")
    return (
        first_events.filter(all_present("pay_ts", "receipt"))
        .groupBy("receipt.pay_channel")
        .agg(F.count("*").alias("transactions"), lags.alias("lags"))
        .select("*", F.explode(lag_by_percentile).alias("pct", "lag_s"))
        .select("pay_channel", "pct", "transactions", "lag_s")
    )


def _classify_pairs(pairs: DataFrame) -> DataFrame:
    status = F.when(F.col("right").isNull(), NO_RECEIPT).when(
        F.col("left").isNull(), NO_PAYMENT
    )
    return pairs.select(*pair_columns(), status.otherwise(MATCHED).alias("status"))


def _validate_bounds(lower: Duration, upper: Duration) -> tuple[int, int]:
    lower_micros, upper_micros = interval_bounds(lower, upper)
    if not lower_micros <= 0 <= upper_micros:
        raise ValueError(
            f"the bounds {lower!r} to {upper!r} must include the payment's own time"
        )
    return lower_micros, upper_micros


def _with_nearest_events(events: DataFrame, candidates: DataFrame) -> DataFrame:
    return asof_join(
        events, candidates, ["tx_id"], at=F.col("ts"), before="before", after="after"
    )


def _find_unmatched(
    events: DataFrame, candidates: DataFrame, lower_micros: int, upper_micros: int
) -> DataFrame:
    """Return events with no candidate within the bounds, adding ``nearest`` (earlier on ties)."""
    gap_before = micros_between("before.ts", "ts")
    gap_after = micros_between("ts", "after.ts")
    has_match = F.coalesce(
        (gap_before <= -lower_micros) | (gap_after <= upper_micros), F.lit(False)
    )
    nearest = F.when(gap_after < gap_before, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    return (
        _with_nearest_events(events, candidates)
        .filter(~has_match)
        .withColumn("nearest", nearest)
    )
