"""Streaming jobs that monitor orders for payment timeouts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.orders import is_create, is_pay, order_timeouts
from storepulse.functions.conditions import all_present
from storepulse.functions.durations import Duration, positive_micros
from storepulse.functions.times import micros_between
from storepulse.sources.feeds import ORDERS
from storepulse.streaming.backlog import Backlog
from storepulse.streaming.intake import Arrival
from storepulse.streaming.job import DEFAULT_LATENESS, RESULTS, StreamJob
from storepulse.streaming.settled import Pattern, get_next_interval, publish_settled


def timeout_pattern(within: Duration) -> Pattern:
    analysis = partial(order_timeouts, within=within)
    return Pattern("timeout", analysis, "create_ts", after=positive_micros(within))


def order_timeouts_job(
    orders: DataFrame,
    output: str,
    within: Duration = "15 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Route orders paid on time to the ``success`` output and all others to ``timeout``."""
    job = StreamJob({ORDERS: orders}, output, lateness)
    return publish_settled(job, timeout_pattern(within), split_by="status")


def order_outcomes_job(
    orders: DataFrame,
    output: str,
    within: Duration = "15 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Maintain a table with one status per order, updated as new events arrive.

    An order is marked ``paid`` or ``timeout`` once its payment deadline passes. A later payment
    changes ``timeout`` to ``paid_late``, and a payment for an unknown order is marked
    ``pay_without_create``. Each micro-batch stores only its changes, which are merged on read.
    """
    limit = positive_micros(within)
    job = StreamJob({ORDERS: orders}, output, lateness)
    is_create_or_pay = all_present("order_id") & (is_create() | is_pay())
    classify = partial(_classify_orders, limit=limit)

    def upsert(arrival: Arrival) -> None:
        events_df = arrival.events.filter(is_create_or_pay).select(
            "order_id", "event_type", "ts"
        )
        if interval := get_next_interval(
            Backlog(job.tables, "steps"), arrival.of(events_df), after=limit
        ):
            # Unpaid orders in the lookahead have not timed out yet; defer them to their own interval.
            is_resolved = all_present("pay_ts") | interval.holds("create_ts")
            changes_df = classify(_extract_order_timestamps(interval.events)).filter(
                is_resolved
            )
            job.tables.accumulate(RESULTS, changes_df, classify)
            affected_df = job.tables.extended(RESULTS, changes_df).join(
                changes_df, "order_id", "left_semi"
            )
            job.show_changes(classify(affected_df))

    job.for_each_arrival(upsert)
    return job.with_results(
        lambda: classify(job.stored(_extract_order_timestamps(*job.no_events())))
    )


def _extract_order_timestamps(events: DataFrame) -> DataFrame:
    return events.select(
        "order_id",
        F.when(is_create(), F.col("ts")).alias("create_ts"),
        F.when(is_pay(), F.col("ts")).alias("pay_ts"),
    )


def _classify_orders(milestones: DataFrame, limit: int) -> DataFrame:
    status = (
        F.when(F.col("create_ts").isNull(), "pay_without_create")
        .when(F.col("pay_ts").isNull(), "timeout")
        .when(micros_between("create_ts", "pay_ts") < limit, "paid")
        .otherwise("paid_late")
    )
    min_timestamps = (F.min(name).alias(name) for name in ("create_ts", "pay_ts"))
    return (
        milestones.groupBy("order_id").agg(*min_timestamps).withColumn("status", status)
    )
