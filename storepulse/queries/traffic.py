"""Queries on page views and visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses import traffic
from storepulse.plans.hourly_traffic import HourlyTraffic
from storepulse.plans.new_visitors import NewVisitors
from storepulse.plans.visitor_sketches import VisitorSketches
from storepulse.queries.loads import with_log_sources
from storepulse.sources.deliveries import split_into_deliveries
from storepulse.sources.feeds import BEHAVIOR
from storepulse.sources.logs import BEHAVIOR_LOG
from storepulse.storage.scratch import materialize, scratch_folder
from storepulse.streaming import traffic as jobs
from storepulse.streaming.replay import replay

VIEWS_SQL = """
SELECT *, epoch_ms(epoch_s * 1000) AS ts, date_trunc('hour', ts) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end
FROM behavior_events WHERE behavior = 'pv' AND epoch_s IS NOT NULL
"""
USER_VIEWS_SQL = f"{VIEWS_SQL} AND user_id IS NOT NULL"


def _bit_offset_sql(num_bits: str) -> str:
    char_codes = (
        "[ascii(digit)::BIGINT FOR digit IN string_split(user_id::VARCHAR, '')]"
    )
    return f"list_reduce({char_codes}, lambda hash, code: (hash * 61 + code) % {num_bits}, 0::BIGINT)"


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-wide page views per hour."""
    return traffic.page_views(BEHAVIOR.load(spark, data_dir))


PAGE_VIEWS_SQL = f"""
SELECT window_start, window_end, count(*) AS views FROM ({VIEWS_SQL}) GROUP BY ALL
"""


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour log and publish hourly page view counts."""
    return replay(spark, data_dir, jobs.page_views_job, BEHAVIOR_LOG)


PAGE_VIEWS_IN_LOG_SQL = with_log_sources(PAGE_VIEWS_SQL, BEHAVIOR_LOG)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users who viewed a page in each hour."""
    return traffic.unique_visitors(BEHAVIOR.load(spark, data_dir))


UNIQUE_VISITORS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS visitors
FROM ({USER_VIEWS_SQL}) GROUP BY ALL
"""


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour log and publish exact hourly unique visitor counts."""
    return replay(spark, data_dir, jobs.unique_visitors_job, BEHAVIOR_LOG)


UNIQUE_VISITORS_IN_LOG_SQL = with_log_sources(UNIQUE_VISITORS_SQL, BEHAVIOR_LOG)


def bitmap_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly visitors by hashing each user to one bitmap bit and counting set bits."""
    return traffic.bitmap_visitors(BEHAVIOR.load(spark, data_dir))


BITMAP_VISITORS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT {_bit_offset_sql("536870912")}) AS visitors
FROM ({USER_VIEWS_SQL}) GROUP BY ALL
"""


def bitmap_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour log and maintain a live hourly visitor count in bounded memory."""
    return replay(spark, data_dir, jobs.bitmap_visitors_job, BEHAVIOR_LOG)


BITMAP_VISITORS_IN_LOG_SQL = with_log_sources(BITMAP_VISITORS_SQL, BEHAVIOR_LOG)


def bitmap_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate bitmap sizes by the visitor undercount caused by hash collisions."""
    return traffic.bitmap_size_sweep(BEHAVIOR.load(spark, data_dir))


BITMAP_SIZE_SWEEP_SQL = f"""
SELECT window_start, bitmap_bits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT {_bit_offset_sql("bitmap_bits")}) AS set_bits,
       visitors - set_bits AS lost_visitors
FROM ({USER_VIEWS_SQL}), (SELECT 1::BIGINT << unnest([8, 12, 16, 20, 24, 29]) AS bitmap_bits)
GROUP BY window_start, bitmap_bits
"""


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with the running count of unique visitors in its hour."""
    return traffic.running_unique_visitors(BEHAVIOR.load(spark, data_dir))


RUNNING_UNIQUE_VISITORS_SQL = f"""
SELECT seq, user_id, ts, window_end,
       count(DISTINCT user_id) OVER (PARTITION BY window_end ORDER BY ts, seq) AS visitors_so_far
FROM ({USER_VIEWS_SQL})
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact unique visitor counts over a one-hour window sliding every five seconds."""
    return traffic.sliding_unique_visitors(BEHAVIOR.load(spark, data_dir))


SLIDING_UNIQUE_VISITORS_SQL = f"""
SELECT epoch_ms((end_s - 3600) * 1000) AS window_start, epoch_ms(end_s * 1000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM (SELECT user_id, (floor(epoch_s / 5)::BIGINT + step) * 5 AS end_s
      FROM ({USER_VIEWS_SQL}), generate_series(1, 720) AS steps(step))
GROUP BY end_s
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact view and visitor counts by hour, day and overall, per category and site."""
    return traffic.traffic_rollup(BEHAVIOR.load(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""
SELECT grain,
       CASE grain WHEN 'hour' THEN window_start WHEN 'day' THEN ts::DATE::TIMESTAMP END
           AS period_start,
       scope, if(scope = 'category', category_id, NULL) AS category_id,
       count(*) AS views, count(DISTINCT user_id) AS visitors
FROM ({VIEWS_SQL}),
     unnest(['hour', 'day', 'all']) AS grains(grain), unnest(['category', 'site']) AS scopes(scope)
GROUP BY 1, 2, 3, 4
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-by-day retention for daily cohorts of new visitors."""
    return traffic.visitor_retention(BEHAVIOR.load(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
WITH users AS (
    SELECT user_id, min(ts)::DATE AS cohort_date, count(*) OVER (PARTITION BY cohort_date) AS size
    FROM ({USER_VIEWS_SQL}) GROUP BY user_id
)
SELECT cohort_date, (ts::DATE - cohort_date)::INT AS day_offset, size AS cohort_size,
       count(DISTINCT user_id) AS visitors, visitors / size AS retention
FROM ({USER_VIEWS_SQL}) JOIN users USING (user_id)
GROUP BY 1, 2, 3
"""


def crawler_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that browse in 20 or more hours of a day, with their share of its views."""
    return traffic.crawler_accounts(BEHAVIOR.load(spark, data_dir))


CRAWLER_ACCOUNTS_SQL = f"""
SELECT ts::DATE AS event_date, user_id, count(DISTINCT window_start) AS active_hours,
       count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM ({VIEWS_SQL}) GROUP BY 1, 2
QUALIFY user_id IS NOT NULL AND active_hours >= 20
"""


def hourly_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the behaviour log's files into the hourly traffic table in three batches."""
    lines = BEHAVIOR_LOG.load(spark, data_dir)
    arrivals = materialize(
        lines.groupBy("file_name").agg(F.min("seq").alias("arrival")), "files"
    )
    table = HourlyTraffic(spark, scratch_folder(spark, "hourly-traffic"))
    for delivery in split_into_deliveries(
        lines.join(arrivals, "file_name"), "arrival", 3
    ):
        table.apply(delivery)
    return table.read()


HOURLY_TRAFFIC_SQL = with_log_sources(
    f"""
    SELECT window_start, category_id, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM ({VIEWS_SQL}) GROUP BY ALL
    """,
    BEHAVIOR_LOG,
)


def live_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events and maintain a table of exact hourly visitor counts."""
    return replay(spark, data_dir, jobs.live_visitors_job, BEHAVIOR)


VISITORS_AND_LAST_VIEW_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS visitors, max(ts) AS last_view_ts
FROM ({USER_VIEWS_SQL}) GROUP BY ALL
"""


def traffic_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events and compute hourly views, visitors and top item in one pass."""
    return replay(spark, data_dir, jobs.traffic_board_job, BEHAVIOR)


TRAFFIC_BOARD_SQL = f"""
WITH hours AS (
    SELECT window_start, window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM ({VIEWS_SQL}) GROUP BY ALL
), hottest AS (
    SELECT window_end, item_id AS top_item_id, count(*) AS top_item_views
    FROM ({VIEWS_SQL}) WHERE item_id IS NOT NULL GROUP BY window_end, item_id
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) = 1
)
SELECT * FROM hours LEFT JOIN hottest USING (window_end)
"""


def late_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events in arrival order and separate out views over a minute late."""
    job = jobs.late_views_job
    return replay(spark, data_dir, job, BEHAVIOR, deliveries=4, in_arrival_order=True)


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events and estimate hourly visitors from a bounded sketch."""
    return replay(spark, data_dir, jobs.approx_visitors_job, BEHAVIOR)


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visitor sketches per hour and category, then roll up daily and overall counts."""
    sketches = VisitorSketches(spark, scratch_folder(spark, "visitor-sketches"))
    sketches.apply(BEHAVIOR.load(spark, data_dir))
    return sketches.read()


def approx_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily first-time visitors using a compact summary of previously seen users."""
    new_visitors = NewVisitors(spark, scratch_folder(spark, "new-visitors"))
    new_visitors.apply(BEHAVIOR.load(spark, data_dir))
    return new_visitors.read()
