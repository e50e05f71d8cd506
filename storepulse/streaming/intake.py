"""Micro-batch ingestion: per-input events, statistics and watermarks.

An input's *clock* is the maximum event time seen so far, across all event types. Its watermark
(``settled``) is the clock minus the allowed lateness. Timestamps are in epoch microseconds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.durations import DAY
from storepulse.sources.feeds import Feed
from storepulse.sources.logs import Log, get_valid_events

# Sentinel far beyond the year 9999, so it is later than any event, window or timeout.
END_OF_TIME = 50_000 * 365 * DAY


@dataclass(frozen=True)
class Arrival:
    """One input's events and watermarks for a single micro-batch."""

    batch: int
    events: DataFrame  # events with a timestamp, including late events
    earliest: int  # minimum event time
    latest: int  # maximum event time; less than earliest if there are no events
    was_settled: int  # watermark before this batch
    settled: int  # watermark after this batch

    def of(self, events: DataFrame) -> "Arrival":
        """Return a copy with the events replaced by a DataFrame derived from them."""
        return replace(self, events=events)

    @classmethod
    def merged(
        cls, arrivals: Sequence["Arrival"], merge: Callable[..., DataFrame]
    ) -> "Arrival":
        """Combine the events of several inputs with ``merge``, using the minimum watermark."""
        return cls(
            arrivals[0].batch,
            merge(*(arrival.events for arrival in arrivals)),
            min(arrival.earliest for arrival in arrivals),
            max(arrival.latest for arrival in arrivals),
            min(arrival.was_settled for arrival in arrivals),
            min(arrival.settled for arrival in arrivals),
        )


class Input:
    """A job input, represented in the job's single query by a struct column of the same name."""

    def __init__(self, source: Feed | Log, stream: DataFrame):
        self.name = source.table
        self._is_log = isinstance(source, Log)
        self.rows = source.parse_to_store(stream) if self._is_log else stream

    def events(self, df: DataFrame) -> DataFrame:
        """Filter the input's rows to valid events with a timestamp."""
        return (
            get_valid_events(df) if self._is_log else df.filter(F.col("ts").isNotNull())
        )

    def may_be_set_aside(self, watermark: int) -> Column:
        """Return a predicate matching malformed lines and events older than ``watermark``."""
        record = F.col(self.name)
        maybe_late = F.unix_micros(record["ts"]) < watermark
        return (
            (maybe_late | record["reason"].isNotNull()) if self._is_log else maybe_late
        )

    def figures(self) -> Column:
        """Return an aggregate of a batch's row count, malformed count and event-time range."""
        record = F.col(self.name)
        event_time = F.unix_micros(record["ts"])
        return F.struct(
            F.count(record).alias("rows"),
            (F.count(record["reason"]) if self._is_log else F.lit(0)).alias(
                "malformed"
            ),
            F.coalesce(F.min(event_time), F.lit(END_OF_TIME)).alias("earliest"),
            F.coalesce(F.max(event_time), F.lit(-END_OF_TIME)).alias("latest"),
        )


def packed(df: DataFrame, name: str) -> DataFrame:
    """Pack all columns into one struct so that inputs with different schemas can be unioned."""
    return df.select(F.struct("*").alias(name))


def unpack_input(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col(name).isNotNull()).select(f"{name}.*")
