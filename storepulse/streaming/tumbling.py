"""Tumbling windows on a stream, built from partial aggregates stored once per micro-batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.durations import Duration, positive_micros
from storepulse.functions.times import period_start, add_micros, utc_date
from storepulse.operators.bitmaps import with_bitmap_word
from storepulse.operators.tumbling import WINDOW_COLUMNS, per_window, with_window
from storepulse.storage.scratch import materialize
from storepulse.streaming.backlog import Backlog
from storepulse.streaming.intake import Arrival
from storepulse.streaming.job import RESULTS, StreamJob

BITMAPS_TABLE = "bitmaps"


def window_deadline(event_filter: Column, size: Duration) -> Column:
    """Return the window end for events matching ``event_filter``, and null otherwise."""
    size_micros = positive_micros(size)
    return F.when(
        event_filter, add_micros(period_start("ts", size_micros), size_micros)
    )


def publish_closed_windows(
    job: StreamJob,
    event_filter: Column,
    size: Duration,
    summarise: Callable[[DataFrame], DataFrame],
    conclude: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Publish each window's final aggregate once the watermark reaches its end.

    ``summarise`` partially aggregates a micro-batch's events, which include their window bounds.
    ``conclude`` merges the partial aggregates into the final result.
    """
    size_micros = positive_micros(size)
    window_end = F.unix_micros("window_end")

    def process_batch(arrival: Arrival) -> None:
        prev_cutoff, cutoff = (
            t - t % size_micros for t in (arrival.was_settled, arrival.settled)
        )
        new_partials = summarise(
            with_window(arrival.events.filter(event_filter), size).filter(
                window_end > prev_cutoff
            )
        )
        backlog = Backlog(job.tables, "open_windows")
        if prev_cutoff < cutoff:
            partials = backlog.with_held(new_partials, (prev_cutoff, cutoff))
            job.publish(
                conclude(partials.filter(window_end.between(prev_cutoff + 1, cutoff))),
                arrival.batch,
            )
        backlog.advance(arrival.of(new_partials.filter(window_end > cutoff)), cutoff)

    def build_empty_result() -> DataFrame:
        return conclude(summarise(with_window(*job.no_events(), size)))

    job.for_each_arrival(process_batch, window_deadline(event_filter, size))
    return job.with_results(lambda: job.published(build_empty_result))


def maintain_distinct_counts(
    job: StreamJob,
    event_filter: Column,
    size: Duration,
    offset: Column,
    **max_columns: str,
) -> StreamJob:
    """Maintain a table of each window's ``visitors``, the running distinct count of ``offset``.

    ``max_columns`` maps extra output columns to the event columns whose maximum they hold. Each
    open window has a bitmap. A micro-batch stores only the newly set bits and adds their number
    to the count. A window's bitmap is evicted when the window closes.
    """
    size_micros = positive_micros(size)
    window_end = F.unix_micros("window_end")
    word_keys = [*WINDOW_COLUMNS, "word"]
    merged_bits = F.bit_or("bits").alias("bits")

    def build_bitmap_words(events: DataFrame) -> DataFrame:
        event_bits = with_bitmap_word(
            with_window(events.filter(event_filter), size), offset
        )
        max_aggs = (F.max(column).alias(name) for name, column in max_columns.items())
        return event_bits.groupBy(*word_keys).agg(merged_bits, *max_aggs)

    def merge_counts(df: DataFrame) -> DataFrame:
        max_aggs = (F.max(name).alias(name) for name in max_columns)
        return per_window(df).agg(F.sum("visitors").alias("visitors"), *max_aggs)

    def count_visitors(words: DataFrame) -> DataFrame:
        return merge_counts(words.withColumn("visitors", F.bit_count("bits")))

    def process_batch(arrival: Arrival) -> None:
        words = materialize(
            build_bitmap_words(arrival.events).filter(window_end > arrival.was_settled),
            "words",
        )
        if (stored_words := job.tables.read(BITMAPS_TABLE)) is not None:
            existing_bits = (
                stored_words.join(words, word_keys, "left_semi")
                .groupBy(*word_keys)
                .agg(F.bit_or("bits"))
            )
            unset_mask = F.bitwise_not(F.coalesce("known", F.lit(0)))
            words = words.join(
                existing_bits.toDF(*word_keys, "known"), word_keys, "left"
            )
            words = materialize(
                words.withColumn("bits", F.col("bits").bitwiseAND(unset_mask)), "new"
            )

        def compact_open_bitmaps(df: DataFrame) -> DataFrame:
            return (
                df.filter(window_end > arrival.settled)
                .groupBy(*word_keys)
                .agg(merged_bits)
            )

        closes_window = (
            arrival.was_settled // size_micros < arrival.settled // size_micros
        )
        new_bits = words.filter(F.col("bits") != 0).select(*word_keys, "bits")
        job.tables.accumulate(
            BITMAPS_TABLE, new_bits, compact_open_bitmaps, compact=closes_window
        )
        counts = job.tables.merge(
            RESULTS, count_visitors(words), utc_date("window_start"), merge_counts
        )
        job.show_changes(counts.filter(window_end > arrival.was_settled))

    job.for_each_arrival(process_batch, window_deadline(event_filter, size))
    return job.with_results(
        lambda: job.stored(count_visitors(build_bitmap_words(*job.no_events())))
    )
