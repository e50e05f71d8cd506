"""Streaming jobs for items, pages, sessions, carts and the app marketing campaign."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses import items, journeys, marketing, pages
from storepulse.analyses.traffic import is_view
from storepulse.functions.conditions import all_present
from storepulse.functions.durations import (
    DAY,
    Duration,
    format_duration,
    positive_micros,
)
from storepulse.functions.parameters import require_positive_int
from storepulse.functions.times import add_micros
from storepulse.operators.sliding import SlidingWindows
from storepulse.operators.tumbling import EVENT_TIME_COLUMN
from storepulse.sources.feeds import BEHAVIOR, MARKETING
from storepulse.sources.logs import ACCESS_LOG, BEHAVIOR_LOG
from storepulse.streaming.job import DEFAULT_LATENESS, StreamJob
from storepulse.streaming.settled import Pattern, publish_settled
from storepulse.streaming.sliding import process_closed_windows, publish_ranking

REPORTS_OUTPUT = "reports"
# Spark's watermark starts at 1970. Shift event times so session gaps stay exact before then too.
_SESSION_CLOCK_OFFSET = 2_000 * 365 * DAY


def hot_items_job(
    lines: DataFrame,
    output: str,
    size: Duration = "1 hour",
    slide: Duration = "5 seconds",
    n: int = 3,
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish the ``n`` most viewed items of each closed window, as rows and as a text report."""
    require_positive_int(n, "n")
    windows = SlidingWindows.of(size, slide)
    job = StreamJob({BEHAVIOR_LOG: lines}, output, lateness)

    def publish(spans: DataFrame, batch_id: int) -> int:
        ranking = items.rank_items_from_spans(spans, windows, n)
        ranking, window_count = publish_ranking(job, ranking, "item_rank", batch_id)
        if window_count:
            reports = items.format_report_rows(items.leaderboard_reports(ranking))
            job.publish(reports, batch_id, REPORTS_OUTPUT, file_format="text")
        return window_count

    process_closed_windows(job, is_view(), windows, ["item_id"], publish)
    return job.with_results(
        partial(job.published, lambda: items.hot_items(*job.no_events()))
    )


def hot_pages_job(
    lines: DataFrame,
    output: str,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
    n: int = 5,
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish the ``n`` most requested URLs in the access logs for each closed window."""
    require_positive_int(n, "n")
    windows = SlidingWindows.of(size, slide)
    job = StreamJob({ACCESS_LOG: lines}, output, lateness)

    def publish(spans: DataFrame, batch_id: int) -> int:
        return publish_ranking(
            job, pages.rank_pages_from_spans(spans, windows, n), "page_rank", batch_id
        )[1]

    process_closed_windows(job, F.lit(True), windows, ["url"], publish)
    return job.with_results(
        partial(job.published, lambda: pages.hot_pages(*job.no_events()))
    )


def channel_counts_job(
    events: DataFrame,
    output: str,
    size: Duration = "1 day",
    slide: Duration = "5 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish each closed window's event counts by channel and behaviour, excluding uninstalls."""
    windows = SlidingWindows.of(size, slide)
    keys = marketing.CHANNEL_KEYS
    job = StreamJob({MARKETING: events}, output, lateness)

    def publish(spans: DataFrame, batch_id: int) -> None:
        job.publish(windows.counts(spans, keys, "events"), batch_id)

    process_closed_windows(job, marketing.is_not_uninstall(), windows, keys, publish)
    build_empty_result = partial(marketing.channel_counts, *job.no_events())
    return job.with_results(partial(job.published, build_empty_result))


def user_sessions_job(
    events: DataFrame,
    output: str,
    gap: Duration = "30 minutes",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish each user session once it has been inactive for longer than ``gap``."""
    job = StreamJob({BEHAVIOR: events}, output, lateness)
    sessions = (
        job.clocked(events, clock=add_micros("ts", _SESSION_CLOCK_OFFSET))
        .filter(all_present("user_id"))
        .groupBy(
            "user_id",
            F.session_window(EVENT_TIME_COLUMN, format_duration(positive_micros(gap))),
        )
        .agg(*journeys.session_aggregates())
    )
    return job.append_results(
        sessions.drop("session_window"), add_micros("ts", positive_micros(gap))
    )


def abandoned_carts_job(
    events: DataFrame,
    output: str,
    within: Duration = "1 hour",
    slice_length: Duration = "5 minutes",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Route each cart addition to the ``bought`` or ``abandoned`` output once ``within`` elapses.

    Additions are evaluated in intervals of ``slice_length``, with the purchases that follow them.
    """
    pattern = Pattern(
        "cart",
        partial(journeys.cart_outcomes, within=within),
        anchor="cart_ts",
        after=positive_micros(within),
        concerns=F.col("behavior").isin("cart", "buy"),
        slice_length=positive_micros(slice_length),
    )
    job = StreamJob({BEHAVIOR: events}, output, lateness)
    return publish_settled(job, pattern, split_by="status")
