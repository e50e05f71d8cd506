"""Half-open, epoch-aligned tumbling windows for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from storepulse.functions.durations import Duration, format_duration, positive_micros
from storepulse.functions.times import period_start, add_micros

WINDOW_COLUMNS = ("window_start", "window_end")
EVENT_TIME_COLUMN = "clock"


def get_event_time(events: DataFrame) -> Column:
    """Return the event time for windows and joins: a stream's watermarked column, else ``ts``."""
    return F.col(
        EVENT_TIME_COLUMN
        if events.isStreaming and EVENT_TIME_COLUMN in events.columns
        else "ts"
    )


def with_window(events: DataFrame, size: Duration) -> DataFrame:
    """Add the window bounds to each event, dropping events with a null timestamp.

    Streaming DataFrames also get Spark's native ``window`` column so the watermark closes windows.
    """
    size_micros = positive_micros(size)
    start = period_start("ts", size_micros)
    windowed = events.filter(F.col("ts").isNotNull())
    windowed = windowed.withColumns(
        {"window_start": start, "window_end": add_micros(start, size_micros)}
    )
    if not events.isStreaming:
        return windowed
    return windowed.withColumn(
        "window", F.window(get_event_time(events), format_duration(size_micros))
    )


def per_window(df: DataFrame, *keys: str) -> GroupedData:
    """Group the result of :func:`with_window`, or an aggregate of it, by window and ``keys``."""
    return df.groupBy(*(["window"] if df.isStreaming else []), *WINDOW_COLUMNS, *keys)
