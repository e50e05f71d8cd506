"""App campaign performance by channel. In this module, ``user_id`` identifies a device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.functions.durations import (
    Duration,
    non_negative_micros,
    positive_micros,
)
from storepulse.functions.times import micros_between, period_index
from storepulse.operators.asof import asof_join
from storepulse.operators.patterns import funnel
from storepulse.operators.sliding import SlidingWindows, split_spans
from storepulse.storage.scratch import materialize

CHANNEL_KEYS = ("channel", "behavior")
# Sketches of 2^14 entries have a standard error of 0.8%.
AUDIENCE_SKETCH_SIZE_LOG2 = 14
REPORTS_PER_JOIN_BUCKET = 64
CHANNEL_BLOCKS = 16


def is_not_uninstall() -> Column:
    """Return a predicate that excludes uninstalls but keeps events with a null behaviour."""
    return ~F.col("behavior").eqNullSafe("uninstall")


def channel_counts(
    events: DataFrame, size: Duration = "1 day", slide: Duration = "5 seconds"
) -> DataFrame:
    """Count ``events`` per channel, behaviour and sliding window, excluding uninstalls."""
    windows = SlidingWindows.of(size, slide)
    spans = windows.with_span(events.filter(is_not_uninstall()))
    return windows.counts(spans, CHANNEL_KEYS, "events")


def channel_funnel(events: DataFrame) -> DataFrame:
    """Count devices per channel at each funnel stage: view, download, install, uninstall."""
    behavior = F.col("behavior")
    stages = {
        "viewed": behavior == "view",
        "downloaded": behavior == "download",
        "installed": behavior == "install",
        "uninstalled": behavior == "uninstall",
    }
    return (
        funnel(events, ["user_id", "channel"], stages)
        .groupBy("channel")
        .agg(*(F.count(name).alias(name) for name in stages))
        .withColumn("install_rate", F.col("installed") / F.col("viewed"))
    )


def install_attribution(events: DataFrame, lookback: Duration = "1 day") -> DataFrame:
    """Attribute each distinct install to the device's last viewed channel within ``lookback``."""
    lookback_micros = non_negative_micros(lookback)
    columns = ["user_id", "ts", "channel"]
    valid_events = events.filter(all_present(*columns))
    installs = (
        valid_events.filter(F.col("behavior") == "install").select(*columns).distinct()
    )
    touches = valid_events.filter(F.col("behavior") == "view").select(*columns)
    last_touch = F.when(
        micros_between("touch.ts", "ts") <= lookback_micros, F.col("touch")
    )
    return asof_join(
        installs, touches, ["user_id"], at=F.col("ts"), before="touch"
    ).select(
        "user_id",
        F.col("ts").alias("install_ts"),
        F.col("channel").alias("install_channel"),
        last_touch.channel.alias("credited_channel"),
        last_touch.ts.alias("view_ts"),
    )


def installed_base(events: DataFrame, interval: Duration = "1 hour") -> DataFrame:
    """Count ``devices`` with the app installed, by install channel, at the end of each period.

    Only periods with an install or uninstall are reported. Counts are accumulated from device
    state changes, which avoids a cross join of devices and reporting periods.
    """
    interval_micros = positive_micros(interval)
    changes = events.filter(
        all_present("user_id", "channel", "ts")
        & F.col("behavior").isin("install", "uninstall")
    ).withColumn("report", period_index("ts", interval_micros) + 1)
    reports = changes.select("report").distinct()

    by_channel = Window.partitionBy("channel").orderBy("report")
    last_report = reports.agg(F.max("report")).scalar()
    count_spans = _net_installs(changes).select(
        "channel",
        F.col("report").alias("first"),
        F.coalesce(F.lead("report").over(by_channel) - 1, last_report).alias("last"),
        F.sum("net").over(by_channel).alias("devices"),
    )
    bucketed = split_spans(
        count_spans.filter(F.col("devices") > 0), REPORTS_PER_JOIN_BUCKET, "bucket"
    )
    same_bucket = F.col("bucket") == F.floor(F.col("report") / REPORTS_PER_JOIN_BUCKET)
    in_span = F.col("report").between(F.col("first"), F.col("last"))
    window_end = F.timestamp_micros(F.col("report") * interval_micros).alias(
        "window_end"
    )
    return bucketed.join(reports, same_bucket & in_span).select(
        window_end, "channel", "devices"
    )


def _net_installs(changes: DataFrame) -> DataFrame:
    """Compute the net change in installed devices per reporting period and channel."""
    # Keep each period's latest change. Uninstalls win ties because their null channel sorts first.
    sort_key = F.struct(
        (-F.unix_micros("ts")).alias("age"),
        F.when(F.col("behavior") == "install", F.col("channel")).alias("channel"),
    )
    states = changes.groupBy("user_id", "report").agg(
        F.min(sort_key).channel.alias("now")
    )
    prev_channel = F.lag("now").over(Window.partitionBy("user_id").orderBy("report"))
    deltas = F.stack(F.lit(2), "now", F.lit(1), "before", F.lit(-1)).alias(
        "channel", "net"
    )
    return (
        states.withColumn("before", prev_channel)
        .select("report", deltas)
        .filter(F.col("channel").isNotNull())
        .groupBy("report", "channel")
        .agg(F.sum("net").alias("net"))
    )


def channel_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the combined and shared device counts for each pair of channels.

    Events are aggregated into one bounded theta sketch per channel, and only the sketches are
    joined. Channels are hashed into blocks, and each pair of blocks forms a separate join key.
    """
    sketches = (
        events.filter(is_not_uninstall() & all_present("user_id", "channel")).groupBy(
            "channel"
        )
        # Hash ids first, because the sketch ignores empty strings.
        .agg(
            F.theta_sketch_agg(F.xxhash64("user_id"), AUDIENCE_SKETCH_SIZE_LOG2).alias(
                "sketch"
            )
        )
    )
    replicated = materialize(sketches, "audiences").select(
        "*",
        F.pmod(F.hash("channel"), F.lit(CHANNEL_BLOCKS)),
        F.explode(F.lit(list(range(CHANNEL_BLOCKS)))),
    )
    pairs = (
        replicated.toDF("channel_a", "a", "block_a", "block_b")
        .join(
            replicated.toDF("channel_b", "b", "block_b", "block_a"),
            ["block_a", "block_b"],
        )
        .filter(F.col("channel_a") < F.col("channel_b"))
    )
    combined = F.theta_sketch_estimate(
        F.theta_union("a", "b", AUDIENCE_SKETCH_SIZE_LOG2)
    )
    shared = F.least(F.theta_sketch_estimate(F.theta_intersection("a", "b")), combined)
    return pairs.select(
        "channel_a",
        "channel_b",
        combined.alias("combined_devices"),
        shared.alias("shared_devices"),
    )
