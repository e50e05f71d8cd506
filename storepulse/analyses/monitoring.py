"""Feed monitoring: gaps, duplicates, out-of-order events and the hourly operations dashboard."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.analyses.logins import is_failure
from storepulse.analyses.orders import is_create
from storepulse.analyses.traffic import views
from storepulse.functions.conditions import all_present, is_non_empty
from storepulse.functions.durations import (
    Duration,
    non_negative_micros,
    positive_micros,
)
from storepulse.functions.times import micros_between, period_index, seconds_between
from storepulse.operators.sequences import Sequences, running_max
from storepulse.operators.tumbling import per_window, with_window
from storepulse.sources.feeds import Feed
from storepulse.storage.scratch import materialize


def event_quality_report(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's duplicates and rows with nulls, missing timestamps or unknown types."""
    return reduce(
        DataFrame.union,
        (_feed_quality_metrics(feed, events) for feed, events in feeds.items()),
    )


def _feed_quality_metrics(feed: Feed, events: DataFrame) -> DataFrame:
    payload_columns = [name for name in events.columns if name != "seq"]

    def count_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    payload_counts = events.groupBy(*payload_columns).agg(F.count("*").alias("copies"))
    return payload_counts.agg(
        F.lit(feed.table).alias("table_name"),
        count_rows(F.lit(True)).alias("row_count"),
        count_rows(~all_present(*payload_columns)).alias("null_rows"),
        count_rows(~all_present("ts")).alias("untimed_rows"),
        count_rows(~F.col(feed.kind_column).isin(*feed.known_kinds)).alias(
            "unknown_rows"
        ),
        (count_rows(F.lit(True)) - F.count("*")).alias("repeated_rows"),
    )


def lateness_profile(
    feeds: Mapping[Feed, DataFrame], delays_s: Sequence[int] = (0, 1, 10, 60, 600, 3600)
) -> DataFrame:
    """Per feed and delay, count rows trailing the maximum event time seen by more than the delay.

    This is the number of rows a streaming job with that allowed lateness could drop.
    """
    arrivals = Sequences.of(_union_feeds(feeds, "seq", "ts"), ["table_name"], ["seq"])
    event_lateness = arrivals.scan(latest=running_max(F.col("ts"))).rows.select(
        "table_name", seconds_between("ts", "latest").alias("behind")
    )
    # Add a null placeholder row per feed so that empty feeds are also reported.
    table_names = F.explode(F.lit([feed.table for feed in feeds])).alias("table_name")
    placeholders = event_lateness.sparkSession.range(1).select(table_names)
    late_counts = [F.count_if(F.col("behind") > delay) for delay in delays_s]
    return (
        event_lateness.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("behind").alias("timed_rows"),
            F.coalesce(F.max("behind"), F.lit(0)).alias("max_behind_s"),
            F.map_from_arrays(F.lit(list(delays_s)), F.array(*late_counts)).alias(
                "late"
            ),
        )
        .select("*", F.explode("late").alias("delay_s", "late_rows"))
        .select("table_name", "delay_s", "timed_rows", "late_rows", "max_behind_s")
    )


def feed_gaps(
    feeds: Mapping[Feed, DataFrame], threshold: Duration = "5 minutes"
) -> DataFrame:
    """Find event-time gaps above ``threshold``, which stall the watermark and may be outages.

    A period of length ``threshold`` cannot contain such a gap, so only each period's minimum and
    maximum timestamps need sorting.
    """
    threshold_micros = positive_micros(threshold)
    periods = _union_feeds(feeds, "ts").groupBy(
        "table_name", period_index("ts", threshold_micros)
    )
    period_bounds = periods.agg(
        F.min("ts").alias("next_ts"), F.max("ts").alias("latest")
    )
    last_ts = F.lag("latest").over(Window.partitionBy("table_name").orderBy("next_ts"))
    return (
        period_bounds.select("table_name", last_ts.alias("last_ts"), "next_ts")
        .filter(micros_between("last_ts", "next_ts") > threshold_micros)
        .withColumn("silent_s", seconds_between("last_ts", "next_ts"))
    )


def _union_feeds(feeds: Mapping[Feed, DataFrame], *columns: str) -> DataFrame:
    """Union ``columns`` across feeds, tagging rows with ``table_name`` and skipping null ``ts``."""
    tagged = (
        events.filter(all_present("ts")).select(
            F.lit(feed.table).alias("table_name"), *columns
        )
        for feed, events in feeds.items()
    )
    return reduce(DataFrame.union, tagged)


def drop_late_events(events: DataFrame, lateness: Duration = "0 seconds") -> DataFrame:
    """Keep timestamped events at most ``lateness`` behind the maximum event time seen so far."""
    valid_events = events.filter(all_present("ts")).withColumn("_feed", F.lit(0))
    arrivals = Sequences.of(valid_events, ["_feed"], ["seq"]).scan(
        _latest=running_max(F.col("ts"))
    )
    is_on_time = micros_between("ts", "_latest") <= non_negative_micros(lateness)
    return arrivals.rows.filter(is_on_time).select(*events.columns)


def late_page_views(events: DataFrame, size: Duration = "1 hour") -> DataFrame:
    """Count the views per window that a stream with zero allowed lateness would keep and drop.

    Such a stream closes a window when the first event of any later window arrives.
    """
    windowed = with_window(events, size)
    # This unpartitioned window sorts only one row per time window, regardless of event volume.
    later_windows = Window.orderBy(F.desc("window_end")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = (
        windowed.groupBy("window_end")
        .agg(F.min("seq").alias("first_seq"))
        .select(
            "window_end", F.min("first_seq").over(later_windows).alias("closing_seq")
        )
    )
    late_count = F.count_if(F.col("seq") > F.col("closing_seq"))
    return per_window(
        views(windowed).join(materialize(cutoffs, "closings"), "window_end")
    ).agg(
        (F.count("*") - late_count).alias("counted_views"),
        late_count.alias("late_views"),
    )


def operations_dashboard(
    behavior: DataFrame,
    marketing: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    size: Duration = "1 hour",
) -> DataFrame:
    """Return one row of key metrics from all five feeds for each non-empty window."""

    def aggregate_metrics(events: DataFrame, **metrics: Column) -> DataFrame:
        grouped = with_window(events, size).groupBy("window_start")
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    is_view = F.col("behavior") == "pv"
    visitors = F.countDistinct(F.when(is_view, F.col("user_id")))
    order_count = F.count_if(is_create())
    payment_count = F.count_if(is_non_empty("tx_id"))
    feed_metrics = [
        aggregate_metrics(behavior, views=F.count_if(is_view), visitors=visitors),
        aggregate_metrics(
            marketing, installs=F.count_if(F.col("behavior") == "install")
        ),
        aggregate_metrics(logins, login_failures=F.count_if(is_failure())),
        aggregate_metrics(orders, orders_created=order_count, payments=payment_count),
        aggregate_metrics(receipts, receipts=F.count("*")),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feed_metrics
    ).fillna(0)
    totals = (
        F.sum(name).alias(name) for name in unioned.columns if name != "window_start"
    )
    return unioned.groupBy("window_start").agg(*totals)
