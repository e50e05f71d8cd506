"""Queries on the health of the feeds."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.analyses import monitoring
from storepulse.queries.traffic import VIEWS_SQL
from storepulse.sources.feeds import BEHAVIOR, FEEDS, Feed
from storepulse.streaming.replay import replay
from storepulse.streaming.traffic import deduplicate_job

_FEEDS_WITH_SEQ = [feed for feed in FEEDS if "seq" in feed.columns]


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five feeds for nulls, unknown event types and duplicate events."""
    return monitoring.event_quality_report(
        {feed: feed.load(spark, data_dir) for feed in FEEDS}
    )


def _quality_sql(feed: Feed) -> str:
    payload_cols = [name for name in feed.columns if name != "seq"]
    return f"""
    SELECT '{feed.table}' AS table_name, count(*) AS row_count,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in payload_cols)}) AS null_rows,
           count(*) FILTER ({feed.epoch_column} IS NULL) AS untimed_rows,
           count(*) FILTER ({feed.kind_column} NOT IN {feed.known_kinds}) AS unknown_rows,
           count(*) - count(DISTINCT row({", ".join(payload_cols)})) AS repeated_rows
    FROM {feed.table}
    """


EVENT_QUALITY_REPORT_SQL = "UNION ALL".join(map(_quality_sql, FEEDS))


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events into a deduplicated table."""
    return replay(spark, data_dir, deduplicate_job, BEHAVIOR)


DISTINCT_BEHAVIOR_SQL = """
SELECT user_id, item_id, category_id, behavior, epoch_ms(epoch_s * 1000) AS ts, min(seq) AS seq
FROM behavior_events WHERE epoch_s IS NOT NULL GROUP BY ALL
"""


def disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's event lateness to help choose a watermark delay for its streaming jobs."""
    events_by_feed = {feed: feed.load(spark, data_dir) for feed in _FEEDS_WITH_SEQ}
    return monitoring.lateness_profile(events_by_feed)


DISORDER_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{feed.table}' AS table_name, delay_s, count(behind) AS timed_rows,
           count(*) FILTER (behind > delay_s) AS late_rows, coalesce(max(behind), 0) AS max_behind_s
    FROM unnest([0, 1, 10, 60, 600, 3600]) AS delays(delay_s)
    LEFT JOIN (SELECT max(epoch_s) OVER (ORDER BY seq) - epoch_s AS behind FROM {feed.table})
      ON true
    GROUP BY delay_s
    """ for feed in _FEEDS_WITH_SEQ)


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes between consecutive events in each feed."""
    return monitoring.feed_gaps({feed: feed.load(spark, data_dir) for feed in FEEDS})


FEED_SILENCES_SQL = "UNION ALL".join(f"""
    SELECT '{feed.table}' AS table_name, lag(ts) OVER (ORDER BY ts) AS last_ts, ts AS next_ts,
           date_diff('second', last_ts, ts) AS silent_s
    FROM (SELECT epoch_ms({"epoch_s * 1000" if "epoch_s" in feed.columns else "epoch_ms"}) AS ts
          FROM {feed.table})
    QUALIFY ts > last_ts + INTERVAL 5 MINUTE
    """ for feed in FEEDS)


def late_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views per hour that a stream with no watermark delay would keep and would drop."""
    return monitoring.late_page_views(BEHAVIOR.load(spark, data_dir))


LATE_PAGE_VIEWS_SQL = f"""
WITH clock AS (
    SELECT seq, epoch_ms(max(epoch_s) OVER (ORDER BY seq) * 1000) AS latest FROM behavior_events
)
SELECT window_start, window_end, count(*) FILTER (latest < window_end) AS counted_views,
       count(*) FILTER (latest >= window_end) AS late_views
FROM ({VIEWS_SQL}) JOIN clock USING (seq) GROUP BY ALL
"""


def hourly_operations_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, installs, failed logins, orders, payments and receipts by hour."""
    return monitoring.operations_dashboard(
        *(feed.load(spark, data_dir) for feed in FEEDS)
    )


HOURLY_OPERATIONS_BOARD_SQL = """
WITH everything(ms, feed, kind, user_id, tx_id) AS (
    SELECT epoch_s * 1000, 'behavior', behavior, user_id, NULL FROM behavior_events
    UNION ALL SELECT epoch_ms, 'marketing', behavior, NULL, NULL FROM marketing_events
    UNION ALL SELECT epoch_s * 1000, 'login', event_type, NULL, NULL FROM login_events
    UNION ALL SELECT epoch_s * 1000, 'order', event_type, NULL, tx_id FROM order_events
    UNION ALL SELECT epoch_s * 1000, 'receipt', NULL, NULL, NULL FROM receipt_events
)
SELECT date_trunc('hour', epoch_ms(ms)) AS window_start,
       count(*) FILTER (feed = 'behavior' AND kind = 'pv') AS views,
       count(DISTINCT user_id) FILTER (kind = 'pv') AS visitors,
       count(*) FILTER (feed = 'marketing' AND kind = 'install') AS installs,
       count(*) FILTER (feed = 'login' AND kind = 'fail') AS login_failures,
       count(*) FILTER (feed = 'order' AND kind = 'create') AS orders_created,
       count(*) FILTER (tx_id <> '') AS payments, count(*) FILTER (feed = 'receipt') AS receipts
FROM everything WHERE ms IS NOT NULL GROUP BY 1
"""
