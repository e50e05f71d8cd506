"""Queries on login attempts."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.analyses import logins
from storepulse.sources.feeds import BEHAVIOR, LOGINS, load_account_reviews
from storepulse.streaming import logins as jobs
from storepulse.streaming.replay import replay

_ATTEMPTS_SQL = """
SELECT *, epoch_ms(epoch_s * 1000) AS ts
FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
"""
_HISTORY_WINDOW_SQL = "WINDOW history AS (PARTITION BY user_id ORDER BY epoch_s, seq)"


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failure of each burst (two or more by one user within two seconds)."""
    return logins.login_failure_bursts(LOGINS.load(spark, data_dir))


def login_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login attempts and emit one alert for each burst of failures."""
    return replay(spark, data_dir, jobs.login_bursts_job, LOGINS)


LOGIN_FAILURE_BURSTS_SQL = f"""
WITH anchored AS (
    SELECT *, min(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s RANGE 2 PRECEDING) AS anchor
    FROM ({_ATTEMPTS_SQL}) WHERE event_type = 'fail'
)
SELECT seq, user_id, ip, ts, count(*) OVER burst AS failures
FROM anchored WINDOW burst AS (PARTITION BY user_id, anchor)
QUALIFY failures >= 2 AND row_number() OVER (burst ORDER BY epoch_s, seq) = 1
"""


def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure that directly follows another by the same user in under two seconds."""
    return logins.consecutive_login_failures(LOGINS.load(spark, data_dir))


def consecutive_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login attempts and alert on two consecutive failures by the same user."""
    return replay(spark, data_dir, jobs.consecutive_failures_job, LOGINS)


CONSECUTIVE_LOGIN_FAILURES_SQL = f"""
SELECT seq, user_id, ip, ts, lag(seq) OVER history AS previous_seq
FROM ({_ATTEMPTS_SQL}) {_HISTORY_WINDOW_SQL}
QUALIFY event_type = 'fail' AND lag(event_type) OVER history = 'fail'
    AND epoch_s - lag(epoch_s) OVER history < 2
"""


def takeover_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the login attempts and alert on a success directly after three failures."""
    return replay(spark, data_dir, jobs.takeover_alerts_job, LOGINS)


TAKEOVER_ALERTS_SQL = f"""
SELECT seq, user_id, ip, ts, lag(ts, 3) OVER history AS first_fail_ts
FROM ({_ATTEMPTS_SQL}) {_HISTORY_WINDOW_SQL}
QUALIFY event_type = 'success' AND epoch_s - lag(epoch_s, 3) OVER history < 60
    AND count(*) FILTER (event_type = 'fail') OVER (history ROWS 3 PRECEDING) = 3
"""


def login_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per streak of rapid consecutive login failures."""
    return logins.login_failure_streaks(LOGINS.load(spark, data_dir))


LOGIN_FAILURE_STREAKS_SQL = f"""
WITH marked AS (
    SELECT *, seq NOT IN (SELECT seq FROM ({CONSECUTIVE_LOGIN_FAILURES_SQL})) AS starts
    FROM ({_ATTEMPTS_SQL})
)
SELECT first(seq ORDER BY epoch_s, seq) AS first_seq, user_id, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS failures, count(DISTINCT nullif(ip, '')) AS addresses
FROM (SELECT *, sum(starts::INT) OVER history AS streak FROM marked {_HISTORY_WINDOW_SQL})
GROUP BY user_id, streak HAVING failures >= 2
"""


def password_spray_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins on five or more accounts in an hour."""
    return logins.password_spray_addresses(LOGINS.load(spark, data_dir))


PASSWORD_SPRAY_ADDRESSES_SQL = f"""
SELECT ip, date_trunc('hour', ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
       count(*) FILTER (event_type = 'fail') AS failures,
       count(*) FILTER (event_type = 'success') AS successes
FROM ({_ATTEMPTS_SQL}) WHERE ip <> '' GROUP BY 1, 2 HAVING failed_users >= 5
"""


def purchases_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made within a day after a consecutive-failure alert on the same account."""
    alerts = consecutive_login_failures(spark, data_dir)
    return logins.purchases_after_alert(alerts, BEHAVIOR.load(spark, data_dir))


PURCHASES_AFTER_ALERT_SQL = f"""
SELECT buy.seq AS buy_seq, user_id, item_id, epoch_ms(epoch_s * 1000) AS buy_ts,
       count(*) AS alerts, max(alert.ts) AS last_alert_ts
FROM behavior_events AS buy JOIN ({CONSECUTIVE_LOGIN_FAILURES_SQL}) AS alert USING (user_id)
WHERE behavior = 'buy' AND epoch_s - epoch(alert.ts) BETWEEN 0 AND 86399
GROUP BY 1, 2, 3, 4
"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by failed logins from shared IP addresses."""
    return logins.login_attack_rings(LOGINS.load(spark, data_dir))


def takeover_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of shared-IP hops from each account to a confirmed takeover."""
    reviews = load_account_reviews(spark, data_dir)
    return logins.hops_to_takeover(LOGINS.load(spark, data_dir), reviews)


def alert_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three alert rules by volume, and by precision and recall on reviewed accounts."""
    reviews = load_account_reviews(spark, data_dir)
    return logins.alert_rule_scorecard(LOGINS.load(spark, data_dir), reviews)


ALERT_RULE_SCORECARD_SQL = "UNION ALL".join(
    f"""
    SELECT '{rule}' AS rule, count(*) AS alerts, count(DISTINCT user_id) AS accounts,
           count(DISTINCT user_id) FILTER (taken_over IS NOT NULL) AS decided_accounts,
           count(DISTINCT user_id) FILTER (taken_over) AS confirmed_accounts,
           confirmed_accounts / nullif(decided_accounts, 0) AS precision,
           confirmed_accounts / (SELECT nullif(count(*), 0) FROM account_reviews WHERE taken_over)
               AS recall
    FROM ({sql}) LEFT JOIN account_reviews USING (user_id)
    """
    for rule, sql in {
        "login_failure_bursts": LOGIN_FAILURE_BURSTS_SQL,
        "consecutive_login_failures": CONSECUTIVE_LOGIN_FAILURES_SQL,
        "takeover_alerts": TAKEOVER_ALERTS_SQL,
    }.items()
)
