"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.models import forecast, propensity, recommendations, segments, takeover
from storepulse.sources.feeds import BEHAVIOR, LOGINS, load_account_reviews
from storepulse.streaming.logins import login_anomalies_job
from storepulse.streaming.replay import replay


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on browsing history and predict which users will buy on the latest day."""
    return propensity.purchase_propensity(BEHAVIOR.load(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on page views and recommend to each user ten items they have not viewed."""
    return recommendations.item_recommendations(BEHAVIOR.load(spark, data_dir))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, cart, favourite and purchase activity."""
    return segments.visitor_segments(BEHAVIOR.load(spark, data_dir))


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's hourly page views for the latest day from the preceding days."""
    return forecast.page_view_forecast(BEHAVIOR.load(spark, data_dir))


def account_takeover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed accounts and score login histories for account takeover risk."""
    reviews = load_account_reviews(spark, data_dir)
    return takeover.account_takeover_scores(LOGINS.load(spark, data_dir), reviews)


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login attempts and score anomalies in IP, hour and time since the last attempt."""
    return replay(spark, data_dir, login_anomalies_job, LOGINS)


LOGIN_ANOMALY_SCORES_SQL = """
WITH traits AS (
    SELECT *, nullif(event_type = 'success', false) AS got_in,
           hour(epoch_ms(epoch_s * 1000)) // 4 AS part_of_day,
           length((epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq))::TEXT)
               AS pace
    FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT now.seq, now.user_id, now.ip, now.event_type, epoch_ms(now.epoch_s * 1000) AS ts,
       count(past.seq) AS earlier_successes,
       log2((earlier_successes + 1)
            / (count(past.seq) FILTER (past.ip IS NOT DISTINCT FROM now.ip) + 1)) AS address_bits,
       log2((earlier_successes + 1)
            / (count(past.seq) FILTER (past.part_of_day = now.part_of_day) + 1)) AS hour_bits,
       log2((earlier_successes + 1)
            / (count(past.seq) FILTER (past.pace = now.pace) + 1)) AS pace_bits,
       address_bits + hour_bits + pace_bits AS score
FROM traits AS now
LEFT JOIN traits AS past
  ON past.user_id = now.user_id AND past.got_in
 AND (past.epoch_s, past.seq) < (now.epoch_s, now.seq)
GROUP BY 1, 2, 3, 4, 5
"""
