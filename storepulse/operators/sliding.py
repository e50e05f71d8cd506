"""Sliding-window counts whose cost does not grow with the window overlap.

Spark's ``window`` duplicates a row for each window that contains it: 720 times for a one-hour
window with a five-second slide, 17,280 times for a one-day window. Here windows are indexed by
their end time, and a *span* is a row ``(keys..., first, last, weight)`` that adds its weight to
windows ``first`` through ``last``. A key's count changes only at span boundaries, so a running sum
over those boundaries produces *runs*: non-overlapping spans whose weight is the key's count. Runs
are exploded into one row per window only after the last shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.durations import Duration, positive_micros
from storepulse.functions.times import floor_div

# Maximum number of windows that a task explodes at a time for one key.
WINDOWS_PER_PIECE = 1_024
# Longer segments split fewer spans, but send more rows of a hot key to a single task.
WINDOWS_PER_SEGMENT = 200


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of ``size`` microseconds; window ``k`` ends at ``k * slide``."""

    size: int
    slide: int

    @classmethod
    def of(cls, size: Duration, slide: Duration) -> "SlidingWindows":
        return cls(positive_micros(size), positive_micros(slide))

    @property
    def overlap(self) -> int:
        """Maximum number of windows per event. This many consecutive windows form a *period*."""
        return -(-self.size // self.slide)

    @property
    def stretch(self) -> int:
        """Windows per *segment*, the unit of processing: one long period or several short ones."""
        return self.overlap * max(1, WINDOWS_PER_SEGMENT // self.overlap)

    def with_span(self, events: DataFrame) -> DataFrame:
        """Convert each timestamped event to a span of weight 1, empty if no window contains it."""
        micros = F.unix_micros("ts")
        span_columns = {
            "first": floor_div(micros, self.slide) + 1,
            "last": floor_div(micros + self.size, self.slide),
            "weight": F.lit(1).cast("bigint"),
        }
        return events.filter(F.col("ts").isNotNull()).withColumns(span_columns)

    def distinct_spans(
        self, events: DataFrame, keys: Sequence[str], distinct_col: str
    ) -> DataFrame:
        """Return spans that count each ``distinct_col`` value once per key and window.

        An event's span is about one period long, so after splitting, each piece touches the start
        or end of a period. A value's pieces within a period therefore merge into a head and a tail.
        This splits nearly every span, so short periods are processed by segment instead.
        """
        if self.stretch > self.overlap and self.size % self.slide == 0:
            return self._distinct_by_stretch(events, keys, distinct_col)
        start = F.col("period") * self.overlap
        is_head = F.col("first") == start
        merged = (
            split_spans(self.with_span(events), self.overlap, "period")
            .groupBy(*keys, distinct_col, "period")
            .agg(
                F.max(F.when(is_head, F.col("last"))).alias("head_last"),
                F.min(F.when(~is_head, F.col("first"))).alias("tail_first"),
            )
        )
        tail_first = F.when(
            F.col("tail_first").isNotNull(),
            F.greatest("tail_first", F.col("head_last") + 1),
        )
        head = _span(start, F.col("head_last"))
        tail = _span(tail_first, start + self.overlap - 1)
        spans = merged.select(*keys, F.inline(F.array(head, tail)))
        return spans.filter(F.col("first") <= F.col("last")).withColumn(
            "weight", F.lit(1)
        )

    def _distinct_by_stretch(
        self, events: DataFrame, keys: Sequence[str], distinct_col: str
    ) -> DataFrame:
        """Truncate each of a value's spans, all one period long, at the start of the next.

        Partial aggregation deduplicates before the shuffle, to at most one entry per start window.
        """

        def truncate_at_next_span(first: Column, index: Column) -> Column:
            return _span(
                first, F.least(first + self.overlap, F.get("entries", index + 1)) - 1
            )

        event_spans = self.with_span(events).withColumn("entry", F.col("first"))
        spans = (
            split_spans(event_spans, self.stretch, "stretch")
            .groupBy(*keys, distinct_col, "stretch")
            .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
            .select(
                *keys,
                "stretch",
                F.inline(F.transform("entries", truncate_at_next_span)),
            )
        )
        start = F.col("stretch") * self.stretch
        clipped = clip_spans(spans, start, start + self.stretch - 1)
        return clipped.select(*keys, "first", "last", F.lit(1).alias("weight"))

    def runs(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum overlapping spans into non-overlapping runs.

        The running sum is partitioned by segment, so even for a hot key, a task processes only
        the key's distinct spans within that segment.
        """
        panes = spans.groupBy(*keys, "first", "last").agg(
            F.sum("weight").alias("weight")
        )
        start_delta = F.struct(
            F.col("first").alias("at"), F.col("weight").alias("change")
        )
        end_delta = F.struct(
            (F.col("last") + 1).alias("at"), (-F.col("weight")).alias("change")
        )
        next_segment_start = (F.col("stretch") + 1) * self.stretch
        pieces = split_spans(panes, self.stretch, "stretch")
        if self.stretch > self.overlap:
            # Most pieces yield both a start and an end delta, so shuffle before doubling the rows.
            # Set the partition count explicitly, or Spark would size tasks by pieces, not deltas.
            num_partitions = int(
                spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            pieces = pieces.repartition(num_partitions, *keys, "stretch")
        deltas = pieces.select(
            *keys, "stretch", F.inline(F.array(start_delta, end_delta))
        )
        window_spec = Window.partitionBy(*keys, "stretch").orderBy("at")
        runs = deltas.filter(F.col("at") < next_segment_start).select(
            *keys,
            F.col("at").alias("first"),
            (F.coalesce(F.lead("at").over(window_spec), next_segment_start) - 1).alias(
                "last"
            ),
            F.sum("change").over(window_spec).alias("weight"),
        )
        return runs.filter((F.col("weight") > 0) & (F.col("first") <= F.col("last")))

    def per_window(
        self, runs: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        """Explode runs into one row per window: bounds, keys, and the weight as ``count_col``."""
        exploded = runs.withColumn("number", F.explode(F.sequence("first", "last")))
        return exploded.select(
            *self.bounds(F.col("number")), *keys, F.col("weight").alias(count_col)
        )

    def counts(
        self, spans: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        """Return the total weight per key and window, omitting zero totals."""
        runs = self.runs(spans, keys)
        if self.overlap > WINDOWS_PER_PIECE:
            # Set the partition count explicitly, or Spark would size tasks by the unexploded runs.
            num_partitions = int(
                spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            runs = split_spans(runs, WINDOWS_PER_PIECE, "piece").repartition(
                num_partitions, *keys, "piece"
            )
        return self.per_window(runs, keys, count_col)

    def bounds(self, window_index: Column) -> tuple[Column, Column]:
        """Return the ``window_start`` and ``window_end`` columns for a window index."""
        end = window_index * self.slide
        return (
            F.timestamp_micros(end - self.size).alias("window_start"),
            F.timestamp_micros(end).alias("window_end"),
        )


def split_spans(spans: DataFrame, length: int, index_col: str) -> DataFrame:
    """Split spans at multiples of ``length`` windows; ``index_col`` holds each interval's index."""
    indices = F.sequence(
        floor_div(F.col("first"), length), floor_div(F.col("last"), length)
    )
    start = F.col(index_col) * length
    return clip_spans(
        spans.withColumn(index_col, F.explode(indices)), start, start + length - 1
    )


def clip_spans(spans: DataFrame, first: Column, last: Column) -> DataFrame:
    """Clip spans to windows ``first`` through ``last``, dropping spans outside that range."""
    bounds = {"first": F.greatest("first", first), "last": F.least("last", last)}
    return spans.withColumns(bounds).filter(F.col("first") <= F.col("last"))


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))
