"""Queries on the most viewed items and the most requested pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.analyses import items
from storepulse.operators.sequences import Sequences, running_sum
from storepulse.queries.loads import REQUESTS_SQL, with_log_sources
from storepulse.sources.deliveries import DELIVERY_COLUMN
from storepulse.sources.feeds import BEHAVIOR
from storepulse.sources.logs import ACCESS_LOG, BEHAVIOR_LOG
from storepulse.storage.scratch import materialize, scratch_folder
from storepulse.streaming import shopping
from storepulse.streaming.replay import deliver, replay

_ITEM_VIEWS_SQL = """
SELECT * FROM behavior_events WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
"""


def _views_in_windows_sql(slide_s: int) -> str:
    """Build SQL that expands each item view into one row per one-hour window containing it."""
    return f"""
    SELECT *, epoch_ms((floor(epoch_s / {slide_s})::BIGINT + step) * {slide_s}000) AS window_end,
           window_end - INTERVAL 1 HOUR AS window_start
    FROM ({_ITEM_VIEWS_SQL}), generate_series(1, {3600 // slide_s}) AS steps(step)
    """


def _top_three_sql(
    slide_s: int, agg_expr: str = "count(*)", alias: str = "views"
) -> str:
    return f"""
    SELECT window_start, window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY {alias} DESC, item_id)::INT
               AS item_rank,
           item_id, {alias}
    FROM (SELECT window_start, window_end, item_id, {agg_expr} AS {alias}
          FROM ({_views_in_windows_sql(slide_s)}) GROUP BY ALL)
    WHERE {alias} > 0
    QUALIFY item_rank <= 3
    """


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour window, sliding every five seconds."""
    return items.hot_items(BEHAVIOR.load(spark, data_dir))


HOT_ITEMS_SQL = _top_three_sql(5)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour log and emit the three most viewed items every five seconds."""
    return replay(spark, data_dir, shopping.hot_items_job, BEHAVIOR_LOG)


HOT_ITEMS_IN_LOG_SQL = with_log_sources(HOT_ITEMS_SQL, BEHAVIOR_LOG)


def stream_progress_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hot items job's progress after each of eight micro-batches, in arrival order."""
    num_deliveries = 8
    lines = BEHAVIOR_LOG.load(spark, data_dir)
    arrivals = Sequences.of(lines.withColumn("log", F.lit(0)), ["log"], ["seq"])
    numbered_lines = arrivals.scan(line=running_sum(F.lit(1))).rows
    delivery_col = F.expr(
        f"(line - 1) * {num_deliveries} div {max(lines.count(), 1)}"
    ).alias(DELIVERY_COLUMN)
    job = deliver(
        partial(shopping.hot_items_job, lateness="0 seconds"),
        {BEHAVIOR_LOG: numbered_lines.select(*lines.columns, delivery_col)},
        num_deliveries,
    )
    cumulative_window = Window.partitionBy("input").orderBy("batch")
    return job.ledger().select(
        (F.col("batch") + 1).cast("int").alias("delivery"),
        F.col("rows").alias("lines_read"),
        F.col("malformed").alias("malformed_lines"),
        F.col("clock").alias("clock_ts"),
        F.col("late").alias("late_views"),
        F.sum("windows").over(cumulative_window).alias("windows_published"),
    )


_PROGRESS_SQL = """
WITH lines AS (
    SELECT 1 + 8 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () AS delivery,
           behavior = 'pv' AS is_view, epoch_s
    FROM behavior_log LEFT JOIN behavior_events USING (seq)
), clocks AS (
    SELECT number AS delivery, count(lines.delivery) AS lines_read,
           count(lines.delivery) - count(epoch_s) AS malformed_lines,
           max(max(epoch_s)) OVER (ORDER BY number) AS clock,
           max(max(epoch_s)) OVER (
               ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM generate_series(1, 8) AS numbers(number) LEFT JOIN lines ON number = lines.delivery
    GROUP BY number
), views AS (
    SELECT delivery, epoch_s // 5 * 5 + 5 AS first_end, coalesce(earlier, -1) AS earlier
    FROM lines JOIN clocks USING (delivery) WHERE is_view
), windows AS (
    SELECT DISTINCT first_end + 5 * step AS window_end
    FROM views, range(720) AS steps(step) WHERE window_end > earlier
)
SELECT delivery::INT AS delivery, lines_read, malformed_lines, epoch_ms(clock * 1000) AS clock_ts,
       (SELECT count(*) FROM views
        WHERE views.delivery = clocks.delivery AND first_end <= views.earlier) AS late_views,
       (SELECT count(*) FROM windows WHERE window_end <= clock) AS windows_published
FROM clocks
"""
PROGRESS_BY_DELIVERY_SQL = with_log_sources(_PROGRESS_SQL, BEHAVIOR_LOG)


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access logs and emit the five most requested URLs every five seconds."""
    return replay(spark, data_dir, shopping.hot_pages_job, ACCESS_LOG)


HOT_PAGES_SQL = f"""
SELECT window_end - INTERVAL 10 MINUTE AS window_start, window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY requests DESC, url)::INT AS page_rank,
       url, requests
FROM (SELECT epoch_ms((epoch_ms(ts) // 5000 + step) * 5000) AS window_end, url, count(*) AS requests
      FROM ({REQUESTS_SQL}), generate_series(1, 120) AS steps(step) GROUP BY ALL)
QUALIFY page_rank <= 5
"""


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and one-hour window, sliding every five minutes."""
    return items.item_window_counts(BEHAVIOR.load(spark, data_dir))


ITEM_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_end, item_id, count(*) AS views
FROM ({_views_in_windows_sql(300)}) GROUP BY ALL
"""


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text leaderboard to ``output`` per one-hour window, sliding every five minutes."""
    ranking = items.hot_items(BEHAVIOR.load(spark, data_dir), slide="5 minutes")
    reports = materialize(items.leaderboard_reports(ranking), "reports")
    items.format_report_rows(reports).write.text(
        output or f"{scratch_folder(spark, 'reports')}/text"
    )
    return reports


HOT_ITEMS_REPORT_SQL = f"""
SELECT window_start, window_end,
       repeat('=', 28) || chr(10)
       || '时间' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
       || string_agg('NO: ' || item_rank || ':item：' || item_id || 'view: ' || views || chr(10), ''
                     ORDER BY item_rank)
       || repeat('=', 43) || chr(10) AS report
FROM ({_top_three_sql(300)}) GROUP BY window_start, window_end
"""


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and hour."""
    return items.hot_items_by_category(BEHAVIOR.load(spark, data_dir))


HOT_ITEMS_BY_CATEGORY_SQL = f"""
SELECT window_start, window_end, category_id,
       row_number() OVER (category ORDER BY views DESC, item_id)::INT AS item_rank,
       item_id, views, sum(views) OVER category::BIGINT AS category_views
FROM (SELECT window_start, window_end, category_id, item_id, count(*) AS views
      FROM ({_views_in_windows_sql(3600)}) WHERE category_id IS NOT NULL GROUP BY ALL)
WINDOW category AS (PARTITION BY window_end, category_id)
QUALIFY item_rank <= 3
"""


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by unique visitors over the past hour, every five minutes."""
    return items.hot_items_by_visitors(BEHAVIOR.load(spark, data_dir))


HOT_ITEMS_BY_VISITORS_SQL = _top_three_sql(300, "count(DISTINCT user_id)", "visitors")


def leaderboard_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first window, last window and best rank of each item's leaderboard streaks."""
    return items.leaderboard_streaks(BEHAVIOR.load(spark, data_dir))


LEADERBOARD_STINTS_SQL = f"""
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
              IS DISTINCT FROM window_end - INTERVAL 5 SECOND AS enters
    FROM ({HOT_ITEMS_SQL})
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, min(item_rank) AS best_rank, max(views) AS peak_views
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS stint
      FROM marked)
GROUP BY item_id, stint
"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour increase in views, per hour."""
    return items.rising_items(BEHAVIOR.load(spark, data_dir))


RISING_ITEMS_SQL = f"""
WITH hourly AS (
    SELECT window_start, window_end, item_id, count(*) AS views
    FROM ({_views_in_windows_sql(3600)}) GROUP BY ALL
), gains AS (
    SELECT now.*, coalesce(before.views, 0) AS previous_views, now.views - previous_views AS gain
    FROM hourly AS now
    LEFT JOIN hourly AS before
      ON before.item_id = now.item_id AND before.window_end = now.window_start
)
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INT AS item_rank,
       item_id, views, previous_views, gain
FROM gains WHERE gain > 0
QUALIFY item_rank <= 3
"""


def view_flood_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who inflate an item's view count by viewing it more than 100 times in a day."""
    return items.excessive_view_users(BEHAVIOR.load(spark, data_dir))


VIEW_FLOOD_USERS_SQL = f"""
SELECT *, views / sum(views) OVER (PARTITION BY event_date, item_id) AS item_share
FROM (SELECT epoch_ms(epoch_s * 1000)::DATE AS event_date, user_id, item_id, count(*) AS views,
             epoch_ms(list(epoch_s ORDER BY epoch_s)[101] * 1000) AS crossed_ts
      FROM ({_ITEM_VIEWS_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL)
QUALIFY views > 100
"""


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with about 0.5% or more of a day's views) in fixed memory."""
    return items.approx_hot_items(BEHAVIOR.load(spark, data_dir))
