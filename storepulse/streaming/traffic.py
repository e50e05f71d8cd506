"""Streaming jobs that count page views and visitors.

Jobs with a ``lines`` argument read the behaviour log; the others read typed behaviour events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.analyses import traffic
from storepulse.analyses.traffic import is_view
from storepulse.functions.conditions import all_present
from storepulse.functions.durations import Duration
from storepulse.functions.hashing import bit_offset
from storepulse.operators.tumbling import WINDOW_COLUMNS, EVENT_TIME_COLUMN, per_window
from storepulse.sources.feeds import BEHAVIOR
from storepulse.sources.logs import BEHAVIOR_LOG
from storepulse.streaming.job import DEFAULT_LATENESS, StreamJob
from storepulse.streaming.tumbling import (
    maintain_distinct_counts,
    publish_closed_windows,
    window_deadline,
)


def page_views_job(
    lines: DataFrame,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish the page views of each window once it has closed."""
    return _publish_views(StreamJob({BEHAVIOR_LOG: lines}, output, lateness), size)


def late_views_job(
    events: DataFrame,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish each window's views once it has closed, and send late views to a side output.

    A window closes after the first batch with an event time at least ``lateness`` past its end.
    The job's results report the total, on-time and late view counts for each window.
    """
    job = _publish_views(StreamJob({BEHAVIOR: events}, output, lateness), size)
    (empty_events,) = job.no_events()

    def combine_view_counts() -> DataFrame:
        on_time = job.published(lambda: traffic.page_views(empty_events))
        late = traffic.page_views(
            job.published(lambda: empty_events, f"late/{BEHAVIOR.table}"), size
        )
        combined = on_time.unionByName(
            late.toDF(*WINDOW_COLUMNS, "late"), allowMissingColumns=True
        ).fillna(0)
        return per_window(combined).agg(
            F.sum(F.col("views") + F.col("late")).alias("total_views"),
            F.sum("views").alias("counted_views"),
            F.sum("late").alias("late_views"),
        )

    return job.with_results(combine_view_counts)


def unique_visitors_job(
    lines: DataFrame,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish the exact number of unique visitors in each window once it has closed."""
    return publish_closed_windows(
        StreamJob({BEHAVIOR_LOG: lines}, output, lateness),
        _is_visit(),
        size,
        summarise=lambda views: views.select(*WINDOW_COLUMNS, "user_id").distinct(),
        conclude=lambda users: per_window(users).agg(
            F.countDistinct("user_id").alias("visitors")
        ),
    )


def approx_visitors_job(
    events: DataFrame,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish each closed window's views and estimated visitors, keeping one sketch per window."""
    job = StreamJob({BEHAVIOR: events}, output, lateness)
    estimates = traffic.approx_unique_visitors(job.clocked(events), size)
    return job.append_results(estimates, window_deadline(_is_visit(), size))


def traffic_board_job(
    events: DataFrame,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Publish one row per closed window with its views, visitors and most viewed item."""
    job = StreamJob({BEHAVIOR: events}, output, lateness)
    summary = traffic.traffic_board(job.clocked(events), size)
    return job.append_results(summary, window_deadline(is_view(), size))


def deduplicate_job(
    events: DataFrame, output: str, lateness: Duration = DEFAULT_LATENESS
) -> StreamJob:
    """Deduplicate events, appending each with its lowest ``seq`` once the watermark passes it.

    Unlike ``dropDuplicates``, an aggregation collapses bursts of duplicates before the shuffle. A
    duplicate that arrives after its event was written is behind the watermark, so is dropped too.
    """
    job = StreamJob({BEHAVIOR: events}, output, lateness)
    dedup_keys = [name for name in events.columns if name != "seq"]
    deduplicated = (
        job.clocked(events)
        .groupBy(EVENT_TIME_COLUMN, *dedup_keys)
        .agg(F.min("seq").alias("seq"))
    )
    return job.append_results(deduplicated.drop(EVENT_TIME_COLUMN), F.col("ts"))


def bitmap_visitors_job(
    lines: DataFrame,
    output: str,
    size: Duration = "1 hour",
    bits: int = traffic.BITMAP_BITS,
    multiplier: int = traffic.HASH_MULTIPLIER,
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Maintain a table of running visitor counts, with state limited to one bitmap per window."""
    job = StreamJob({BEHAVIOR_LOG: lines}, output, lateness)
    return maintain_distinct_counts(
        job, _is_visit(), size, bit_offset("user_id", bits, multiplier)
    )


def live_visitors_job(
    events: DataFrame,
    output: str,
    size: Duration = "1 hour",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Upsert each open window's exact running visitor count and latest view time into a table.

    The count is exact because the user id itself is the offset into the window's sparse bitmap.
    """
    job = StreamJob({BEHAVIOR: events}, output, lateness)
    return maintain_distinct_counts(
        job, _is_visit(), size, F.col("user_id"), last_view_ts="ts"
    )


def _is_visit() -> Column:
    return is_view() & all_present("user_id")


def _publish_views(job: StreamJob, size: Duration) -> StreamJob:
    return publish_closed_windows(
        job,
        is_view(),
        size,
        summarise=lambda views: per_window(views).agg(F.count("*").alias("views")),
        conclude=lambda counts: per_window(counts).agg(F.sum("views").alias("views")),
    )
