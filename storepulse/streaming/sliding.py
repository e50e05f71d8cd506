"""Incremental aggregation of heavily overlapping sliding windows on a stream.

A micro-batch's events are counted per key and slide. These *panes* are spans (see
:mod:`storepulse.operators.sliding`), and each is stored once. A second table holds each key's
running total over the panes currently in the window. To close a range of windows, the job reads
the totals and only the panes that enter or leave within that range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import period_start, add_micros
from storepulse.operators.sliding import SlidingWindows, clip_spans
from storepulse.storage.scratch import materialize, materialize_measured
from storepulse.streaming.backlog import Backlog
from storepulse.streaming.intake import Arrival
from storepulse.streaming.job import StreamJob

PANES_TABLE = "panes"
TOTALS_TABLE = "totals"


def process_closed_windows(
    job: StreamJob,
    event_filter: Column,
    windows: SlidingWindows,
    keys: Sequence[str],
    on_close: Callable[[DataFrame, int], int | None],
) -> None:
    """Call ``on_close`` with all spans of the newly closed windows and the batch id.

    A window closes when the watermark reaches its end. Events matching ``event_filter`` count
    towards those of their windows still open on arrival, and are recorded as late if they miss any.
    """
    first = F.col("first")
    last = F.col("last")
    weight = F.col("weight")

    def sum_weights(df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            df.groupBy(*keys, *extra_keys)
            .agg(F.sum(weight).alias("weight"))
            .filter(weight != 0)
        )

    def process_batch(arrival: Arrival) -> int | None:
        prev_closed = arrival.was_settled // windows.slide
        last_closed = arrival.settled // windows.slide
        spans = windows.with_span(arrival.events.filter(event_filter))
        new_panes = sum_weights(
            clip_spans(spans, F.lit(prev_closed + 1), last), "first", "last"
        )

        entry_range = prev_closed * windows.slide, last_closed * windows.slide
        exit_range = [bound + windows.slide - windows.size for bound in entry_range]
        backlog = Backlog(job.tables, PANES_TABLE)
        panes = backlog.with_held(new_panes, entry_range, exit_range)
        backlog.advance(arrival.of(new_panes.filter(last > last_closed)), exit_range[1])
        if last_closed == prev_closed:
            return 0

        is_entering, is_leaving = (
            bound.between(prev_closed + 1, last_closed) for bound in (first, last)
        )
        boundary_panes = materialize(panes.filter(is_entering | is_leaving), "panes")
        retractions = boundary_panes.filter(~is_entering).select(
            *keys, (-weight).alias("weight")
        )
        deltas = (
            boundary_panes.filter(~is_leaving).select(*keys, weight).union(retractions)
        )
        base_totals = sum_weights(job.tables.extended(TOTALS_TABLE, retractions))
        job.tables.accumulate(TOTALS_TABLE, deltas, sum_weights)

        # The totals have null bounds, so clipping makes them cover all closing windows.
        closing_spans = boundary_panes.unionByName(
            base_totals, allowMissingColumns=True
        )
        return on_close(
            clip_spans(closing_spans, F.lit(prev_closed + 1), F.lit(last_closed)),
            arrival.batch,
        )

    first_window_end = add_micros(period_start("ts", windows.slide), windows.slide)
    job.for_each_arrival(process_batch, deadline=F.when(event_filter, first_window_end))


def publish_ranking(
    job: StreamJob, ranking: DataFrame, rank_column: str, batch: int
) -> tuple[DataFrame, int]:
    """Publish per-window rankings. Return the materialized rankings and the number of windows."""
    ranking, metrics = materialize_measured(
        ranking, "ranking", windows=F.count_if(F.col(rank_column) == 1)
    )
    if metrics["windows"]:
        job.publish(ranking, batch)
    return ranking, metrics["windows"]
