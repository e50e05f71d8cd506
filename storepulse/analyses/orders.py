"""Order analyses: payment timeouts, payment latency, settlement and lifecycle validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present, is_non_empty
from storepulse.functions.durations import Duration, positive_micros
from storepulse.functions.times import (
    micros_between,
    period_start,
    seconds_between,
    add_micros,
)
from storepulse.operators.asof import asof_join
from storepulse.operators.matching import interval_bounds
from storepulse.operators.patterns import (
    INTERRUPTED,
    SUCCESS,
    TIMEOUT,
    funnel,
    match_or_timeout,
)
from storepulse.operators.sequences import Sequences, running_max
from storepulse.operators.tumbling import with_window
from storepulse.sources.feeds import ORDERS
from storepulse.storage.scratch import materialize


def is_create() -> Column:
    return F.col("event_type") == "create"


def is_pay() -> Column:
    return F.col("event_type") == "pay"


def order_timeouts(orders: DataFrame, within: Duration = "15 seconds") -> DataFrame:
    """Label each create event ``success`` if payment directly follows in time, else ``timeout``.

    Create events interrupted by another event type before the timeout are excluded.
    """
    outcomes = _classify_order_outcomes(orders, within).filter(
        F.col("status") != INTERRUPTED
    )
    return outcomes.select("seq", "order_id", F.col("ts").alias("create_ts"), "status")


def order_timeout_rates(
    orders: DataFrame, within: Duration = "15 seconds", size: Duration = "1 hour"
) -> DataFrame:
    """Compute outcome counts and timeout rate per window, including interrupted create events."""
    status = F.col("status")
    return (
        with_window(_classify_order_outcomes(orders, within), size)
        .groupBy("window_start")
        .agg(
            F.count("*").alias("creates"),
            F.count_if(status == SUCCESS).alias("successes"),
            F.count_if(status == TIMEOUT).alias("timeouts"),
            F.count_if(status == INTERRUPTED).alias("interrupted"),
        )
        .withColumn("timeout_rate", F.col("timeouts") / F.col("creates"))
    )


def pay_delay_percentiles(
    orders: DataFrame,
    size: Duration = "1 hour",
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of the creation-to-payment delay in seconds, by creation window.

    Percentiles are derived from a histogram with one-second bins rather than individual orders.
    """
    histogram = (
        funnel(orders, ["order_id"], {"created": is_create(), "paid": is_pay()})
        .filter(F.col("paid").isNotNull())
        .groupBy(
            period_start("created.ts", positive_micros(size)).alias("window_start"),
            seconds_between("created.ts", "paid.ts").alias("delay"),
        )
        .agg(F.count("*").alias("orders"))
    )
    window = Window.partitionBy("window_start")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("orders").over(window.orderBy("delay")),
            "paid_orders": F.sum("orders").over(window),
        }
    )

    def compute_percentile(percentile: int) -> Column:
        reaches_percentile = F.col("so_far") * 100 >= F.col("paid_orders") * percentile
        return F.min(F.when(reaches_percentile, F.col("delay"))).alias(
            f"p{percentile}_s"
        )

    return cumulative.groupBy("window_start", "paid_orders").agg(
        *map(compute_percentile, percentiles), F.max("delay").alias("max_s")
    )


def order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    within: Duration = "15 seconds",
    lower: Duration = "-3 seconds",
    upper: Duration = "5 seconds",
) -> DataFrame:
    """Match each created order to its first payment and the first receipt within the time bounds.

    ``status`` is ``unpaid``, ``no_receipt`` or ``settled``.
    """
    within_micros = positive_micros(within)
    lower_micros, upper_micros = interval_bounds(lower, upper)
    stages = {"created": is_create(), "paid": is_pay()}
    order_payments = funnel(
        orders, ["order_id"], stages, details=["seq", "tx_id"]
    ).select(
        "order_id",
        F.col("created.ts").alias("create_ts"),
        F.col("paid.ts").alias("pay_ts"),
        "paid.tx_id",
    )
    valid_receipts = receipts.filter(is_non_empty("tx_id")).select(
        "tx_id", "ts", "seq", "pay_channel"
    )
    joined = asof_join(
        materialize(order_payments, "orders"),
        valid_receipts,
        ["tx_id"],
        add_micros("pay_ts", lower_micros),
        after="next",
    )
    receipt = F.when(micros_between("pay_ts", "next.ts") <= upper_micros, F.col("next"))
    status = F.when(F.col("pay_ts").isNull(), "unpaid").when(
        receipt.isNull(), "no_receipt"
    )
    is_on_time = F.coalesce(
        micros_between("create_ts", "pay_ts") < within_micros, F.lit(False)
    )
    return joined.select(
        *order_payments.columns,
        is_on_time.alias("paid_in_time"),
        receipt.ts.alias("receipt_ts"),
        receipt.pay_channel.alias("pay_channel"),
        status.otherwise("settled").alias("status"),
    )


def order_lifecycle_violations(orders: DataFrame) -> DataFrame:
    """Return order events that are invalid state transitions, each with its ``violation``.

    The first matching rule applies: ``before_create``, ``refund_without_pay``, then
    ``after_cancel`` (a payment or modification of a cancelled order).
    """
    event_type = F.col("event_type")
    columns = ["seq", "order_id", "event_type", "ts"]
    events = orders.filter(
        all_present("order_id", "ts") & event_type.isin(*ORDERS.known_kinds)
    )
    states = Sequences.of(events, ["order_id"], ["ts", "seq"]).scan(
        created=running_max(is_create()),
        paid=running_max(is_pay()),
        cancelled=running_max(event_type == "cancel"),
    )
    violation = (
        F.when(~F.col("created"), "before_create")
        .when((event_type == "refund") & ~F.col("paid"), "refund_without_pay")
        .when(event_type.isin("pay", "modify") & F.col("cancelled"), "after_cancel")
    )
    return states.rows.filter(violation.isNotNull()).select(
        *columns, violation.alias("violation")
    )


def _classify_order_outcomes(orders: DataFrame, within: Duration) -> DataFrame:
    return match_or_timeout(orders, ["order_id"], is_create(), is_pay(), within)
