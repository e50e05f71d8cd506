"""Streaming jobs that raise alerts on login attempts."""

from functools import partial

from pyspark.sql import DataFrame

from storepulse.analyses import logins as analyses
from storepulse.functions.durations import (
    Duration,
    non_negative_micros,
    positive_micros,
)
from storepulse.functions.parameters import require_positive_int
from storepulse.models.anomalies import add_up_habits, score_logins
from storepulse.sources.feeds import LOGINS
from storepulse.streaming.backlog import Backlog
from storepulse.streaming.intake import Arrival
from storepulse.streaming.job import DEFAULT_LATENESS, StreamJob
from storepulse.streaming.settled import Pattern, get_next_interval, publish_settled


def burst_pattern(within: Duration, min_failures: int = 2) -> Pattern:
    require_positive_int(min_failures, "min_failures")
    window_micros = non_negative_micros(within)
    analysis = partial(
        analyses.login_failure_bursts, within=within, min_failures=min_failures
    )
    # Look back two windows: whether a failure starts a burst depends on preceding failures' bursts.
    return Pattern(
        "burst",
        analysis,
        "ts",
        2 * window_micros,
        window_micros,
        concerns=analyses.is_failure(),
    )


def consecutive_pattern(within: Duration) -> Pattern:
    analysis = partial(analyses.consecutive_login_failures, within=within)
    return Pattern("consecutive", analysis, "ts", before=positive_micros(within))


def login_bursts_job(
    logins: DataFrame,
    output: str,
    within: Duration = "2 seconds",
    min_failures: int = 2,
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Raise one alert for each burst of at least ``min_failures`` failures by a user."""
    job = StreamJob({LOGINS: logins}, output, lateness)
    return publish_settled(job, burst_pattern(within, min_failures))


def consecutive_failures_job(
    logins: DataFrame,
    output: str,
    within: Duration = "2 seconds",
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Alert when a user has two consecutive failed logins less than ``within`` apart."""
    job = StreamJob({LOGINS: logins}, output, lateness)
    return publish_settled(job, consecutive_pattern(within))


def takeover_alerts_job(
    logins: DataFrame,
    output: str,
    within: Duration = "60 seconds",
    failures: int = 3,
    lateness: Duration = DEFAULT_LATENESS,
) -> StreamJob:
    """Alert when a login succeeds immediately after ``failures`` consecutive failed attempts."""
    require_positive_int(failures, "failures")
    job = StreamJob({LOGINS: logins}, output, lateness)
    analysis = partial(analyses.takeover_alerts, within=within, failures=failures)
    return publish_settled(
        job, Pattern("takeover", analysis, "ts", before=positive_micros(within))
    )


def login_anomalies_job(
    logins: DataFrame, output: str, lateness: Duration = DEFAULT_LATENESS
) -> StreamJob:
    """Publish an anomaly score per login attempt, updating account baselines incrementally."""
    job = StreamJob({LOGINS: logins}, output, lateness)

    def score_batch(arrival: Arrival) -> None:
        if interval := get_next_interval(Backlog(job.tables, "attempts"), arrival):
            scores_df, baseline_updates_df = score_logins(
                interval.events, job.tables.read("habits")
            )
            job.publish(scores_df, arrival.batch)
            job.tables.accumulate("habits", baseline_updates_df, add_up_habits)

    job.for_each_arrival(score_batch)
    return job.with_results(
        partial(job.published, lambda: score_logins(*job.no_events())[0])
    )
