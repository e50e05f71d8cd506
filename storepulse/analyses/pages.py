"""Page popularity rankings from web server requests."""

from pyspark.sql import DataFrame

from storepulse.functions.durations import Duration
from storepulse.operators.sliding import SlidingWindows
from storepulse.operators.sliding_top import sliding_top_n


def hot_pages(
    requests: DataFrame,
    size: Duration = "10 minutes",
    slide: Duration = "5 seconds",
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` most requested URLs per sliding window, regardless of method or status.

    URLs are compared exactly, excluding the query string. Ties are broken by ascending URL.
    """
    windows = SlidingWindows.of(size, slide)
    return rank_pages_from_spans(windows.with_span(requests), windows, n)


def rank_pages_from_spans(
    spans: DataFrame, windows: SlidingWindows, n: int
) -> DataFrame:
    """Compute :func:`hot_pages` from requests already converted to window spans."""
    return sliding_top_n(spans, windows, "url", n, rank="page_rank", count="requests")
