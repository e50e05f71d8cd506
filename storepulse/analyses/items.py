"""Item popularity over time. Ranking ties are broken by ascending item id."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.analyses.traffic import views
from storepulse.functions.durations import HOUR, Duration, positive_micros
from storepulse.functions.leaderboard import format_leaderboard
from storepulse.functions.times import period_index, utc_date
from storepulse.operators.lookup import lookup
from storepulse.operators.ranking import top_n
from storepulse.operators.sliding import SlidingWindows
from storepulse.operators.sliding_top import sliding_top_n
from storepulse.operators.tumbling import WINDOW_COLUMNS, per_window, with_window
from storepulse.storage.scratch import materialize


def hot_items(
    events: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
    n: int = 3,
) -> DataFrame:
    """Return the ``n`` most viewed items in each non-empty sliding window."""
    windows = SlidingWindows.of(size, slide)
    return rank_items_from_spans(
        windows.with_span(views(events, "item_id")), windows, n
    )


def rank_items_from_spans(
    spans: DataFrame, windows: SlidingWindows, n: int
) -> DataFrame:
    """Compute :func:`hot_items` from views already converted to window spans."""
    return sliding_top_n(spans, windows, "item_id", n, rank="item_rank", count="views")


def item_window_counts(
    events: DataFrame, size: Duration = "1 hour", slide: Duration = "5 minutes"
) -> DataFrame:
    """Count views per item and sliding window. The rankings are based on these counts."""
    windows = SlidingWindows.of(size, slide)
    return windows.counts(
        windows.with_span(views(events, "item_id")), ["item_id"], "views"
    )


def hot_items_by_visitors(
    events: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "5 minutes",
    n: int = 3,
) -> DataFrame:
    """Return the top ``n`` items per window by distinct visitors, so reloads have no effect."""
    windows = SlidingWindows.of(size, slide)
    spans = windows.distinct_spans(
        views(events, "user_id", "item_id"), ["item_id"], "user_id"
    )
    return sliding_top_n(
        spans, windows, "item_id", n, rank="item_rank", count="visitors"
    )


def hot_items_by_category(
    events: DataFrame, size: Duration = "1 hour", n: int = 3
) -> DataFrame:
    """Return the ``n`` most viewed items per category and window, with the category total."""
    keys = [*WINDOW_COLUMNS, "category_id"]
    windowed_views = with_window(views(events, "item_id", "category_id"), size)
    counts = windowed_views.groupBy(*keys, "item_id").agg(F.count("*").alias("views"))
    totals = counts.groupBy(*keys).agg(F.sum("views").alias("category_views"))
    ranked = top_n(counts, keys, "views", "item_id", n, "item_rank").join(totals, keys)
    return ranked.select(*keys, "item_rank", "item_id", "views", "category_views")


def rising_items(events: DataFrame, size: Duration = "1 hour", n: int = 3) -> DataFrame:
    """Return the top ``n`` items per window by increase in views over the previous window."""
    windowed_views = with_window(views(events, "item_id"), size)
    counts = per_window(windowed_views, "item_id").agg(F.count("*").alias("views"))
    # Aggregation leaves one row per item and window, so popular items do not cause skew.
    by_item = Window.partitionBy("item_id").orderBy("window_start")
    is_adjacent = F.lag("window_end").over(by_item) == F.col("window_start")
    gains = (
        counts.withColumn(
            "previous_views",
            F.when(is_adjacent, F.lag("views").over(by_item)).otherwise(0),
        )
        .withColumn("gain", F.col("views") - F.col("previous_views"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_n(gains, ["window_end"], "gain", "item_id", n, "item_rank")
    return ranked.select(
        *WINDOW_COLUMNS, "item_rank", "item_id", "views", "previous_views", "gain"
    )


def leaderboard_reports(ranking: DataFrame) -> DataFrame:
    """Format a :func:`hot_items` ranking as one text ``report`` per window."""
    entries = F.collect_list(F.struct("item_rank", "item_id", "views"))
    return ranking.groupBy(*WINDOW_COLUMNS).agg(
        format_leaderboard("window_end", entries).alias("report")
    )


def format_report_rows(reports: DataFrame) -> DataFrame:
    """Strip trailing newlines from reports, since Spark's text writer appends its own.

    Reports are partitioned by hour and sorted, so each hour is written in order to a single file.
    """
    by_hour = reports.repartition(period_index("window_end", HOUR))
    return by_hour.sortWithinPartitions("window_end").select(
        F.rtrim("report", F.lit("\n"))
    )


def leaderboard_streaks(
    events: DataFrame,
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
    n: int = 3,
) -> DataFrame:
    """Find item streaks of consecutive :func:`hot_items` windows, with best rank and peak views."""
    # Gaps and islands: the window index minus the row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    streak_id = period_index("window_end", positive_micros(slide)) - row_number
    return (
        hot_items(events, size, slide, n)
        .withColumn("stint", streak_id)
        .groupBy("item_id", "stint")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("window_count"),
            F.min("item_rank").alias("best_rank"),
            F.max("views").alias("peak_views"),
        )
        .drop("stint")
    )


def excessive_view_users(events: DataFrame, limit: int = 100) -> DataFrame:
    """Find users who view one item more than ``limit`` times in a day.

    ``crossed_ts`` is when they exceeded the limit; ``item_share`` is their share of its daily views.
    """
    item_day_keys = ["event_date", "item_id"]
    keys = ["event_date", "user_id", "item_id"]
    dated_views = views(events, "user_id", "item_id").withColumn(
        "event_date", utc_date("ts")
    )
    counts = dated_views.groupBy(*keys).agg(F.count("*").alias("views"))
    over_limit = materialize(counts.filter(F.col("views") > limit), "floods")

    # Pre-aggregate so the sort is bounded by the day's distinct timestamps, not the view count.
    cumulative_views = F.sum("count").over(Window.partitionBy(*keys).orderBy("ts"))
    limit_crossings = (
        dated_views.join(over_limit, keys)
        .groupBy(*keys, "views", "ts")
        .count()
        .withColumn("so_far", cumulative_views)
        .filter((F.col("so_far") > limit) & (F.col("so_far") - F.col("count") <= limit))
    )
    flagged_item_views = dated_views.join(over_limit, item_day_keys, "left_semi")
    totals = flagged_item_views.groupBy(*item_day_keys).agg(
        F.count("*").alias("item_views")
    )
    share = (F.col("views") / F.col("item_views")).alias("item_share")
    with_totals = lookup(limit_crossings, totals, item_day_keys)
    return with_totals.select(*keys, "views", F.col("ts").alias("crossed_ts"), share)


def approx_hot_items(
    events: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Estimate each day's most viewed items (heavy hitters) with a fixed-size sketch.

    Every item with at least ``share`` of the day's views is returned, and none with less than
    ``share - error``. The count error is at most ``error`` times the day's total views.
    """
    if not 0 < error < share <= 1:
        raise ValueError("the error must be positive and smaller than the share")
    # Tracking m items bounds the sketch error at 3.5 / m of the total; target half of ``error``.
    max_tracked = ceil(7 / error)
    k = ceil(1 / (share - error))
    top_items = F.expr(f"approx_top_k(item_id, {k}, {max(max_tracked, k)})")
    return (
        views(events, "item_id")
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(top_items.alias("leaders"), F.count("*").alias("day_views"))
        .select(
            "event_date", F.inline("leaders").alias("item_id", "views"), "day_views"
        )
        .filter(F.col("views") >= (share - error / 2) * F.col("day_views"))
    )
