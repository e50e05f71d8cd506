"""Run a batch analysis on a stream, one settled event-time interval at a time.

A pattern's result for an event depends only on events within a bounded lookback (``before``) and
lookahead (``after``). Once the watermark passes the lookahead, the event is *settled*: the batch
analysis runs on it with both margins, and the result is final. This needs no per-key buffers or
timers, hot keys are distributed as in any batch analysis, and no event is processed in Python.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.storage.tables import TableStore
from storepulse.streaming.backlog import Backlog
from storepulse.streaming.intake import Arrival
from storepulse.streaming.job import StreamJob


@dataclass(frozen=True)
class SettledInterval:
    """A settled event-time interval ``[start, end)``, with its events and those in its margins."""

    events: DataFrame
    start: int
    end: int

    def holds(self, timestamp: Column | str) -> Column:
        """Return whether ``timestamp`` lies in the interval, excluding its margins."""
        return F.unix_micros(timestamp).between(self.start, self.end - 1)


def get_next_interval(
    backlog: Backlog,
    arrival: Arrival,
    before: int = 0,
    after: int = 0,
    slice_length: int = 1,
) -> SettledInterval | None:
    """Advance the backlog and return the newly settled interval, if any, without late events.

    The margins are in microseconds. Intervals end only at multiples of ``slice_length``, so a
    job with wide margins does not have to read them in every micro-batch.
    """
    start, end = (
        (watermark - after) // slice_length * slice_length
        for watermark in (arrival.was_settled, arrival.settled)
    )
    event_time = F.unix_micros("ts")
    on_time_events = arrival.events.filter(event_time >= arrival.was_settled)
    events = (
        backlog.with_held(on_time_events, (start - before, end + after))
        if start < end
        else None
    )
    backlog.advance(
        arrival.of(on_time_events.filter(event_time >= end - before)), end - before
    )
    return events and SettledInterval(
        events.filter(event_time.between(start - before, end + after - 1)), start, end
    )


@dataclass(frozen=True)
class Pattern:
    """An analysis whose output rows depend only on events near their ``anchor`` timestamp."""

    name: str
    analysis: Callable[[DataFrame], DataFrame]
    anchor: Column | str
    before: int = 0
    after: int = 0
    concerns: Column | None = None
    slice_length: int = 1

    def decide(self, tables: TableStore, arrival: Arrival) -> DataFrame | None:
        """Return the rows finalized by this micro-batch, or None if it settles no interval."""
        if self.concerns is not None:
            arrival = arrival.of(arrival.events.filter(self.concerns))
        backlog = Backlog(tables, f"{self.name}_events")
        interval = get_next_interval(
            backlog, arrival, self.before, self.after, self.slice_length
        )
        return interval and self.judge(tables, interval)

    def judge(self, tables: TableStore, interval: SettledInterval) -> DataFrame:
        return self.analysis(interval.events).filter(interval.holds(self.anchor))


def publish_settled(
    job: StreamJob,
    pattern: Pattern,
    merge_inputs: Callable[..., DataFrame] = lambda events: events,
    split_by: str | None = None,
) -> StreamJob:
    """Publish each result row once. ``merge_inputs`` combines the inputs into one DataFrame."""

    def process_batch(*arrivals: Arrival) -> None:
        arrival = Arrival.merged(arrivals, merge_inputs)
        if (finalized := pattern.decide(job.tables, arrival)) is not None:
            job.publish(finalized, arrival.batch, split_by=split_by)

    def build_empty_result() -> DataFrame:
        return pattern.analysis(merge_inputs(*job.no_events()))

    job.for_each_arrival(process_batch)
    return job.with_results(lambda: job.published(build_empty_result))
