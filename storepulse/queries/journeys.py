"""Queries on user journeys: sessions, transitions and funnels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses import journeys
from storepulse.operators.patterns import INTERRUPTED, match_or_timeout
from storepulse.sources.feeds import BEHAVIOR, load_site_events
from storepulse.storage.scratch import materialize
from storepulse.streaming import shopping
from storepulse.streaming.replay import replay


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of over 30 minutes."""
    return journeys.user_sessions(BEHAVIOR.load(spark, data_dir))


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events and emit each session after 30 minutes of inactivity."""
    return replay(spark, data_dir, shopping.user_sessions_job, BEHAVIOR)


USER_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS pause
    FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s) AS visit
    FROM marked
)
SELECT user_id, epoch_ms(min(epoch_s) * 1000) AS session_start,
       epoch_ms(max(epoch_s) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutive behaviours."""
    return journeys.behavior_transitions(BEHAVIOR.load(spark, data_dir))


BEHAVIOR_TRANSITIONS_SQL = """
WITH kinds AS (
    SELECT *, if(behavior IN ('pv', 'cart', 'fav', 'buy'), behavior, 'other') AS to_kind
    FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), steps AS (
    SELECT *, lag(to_kind) OVER history AS from_kind, epoch_s - lag(epoch_s) OVER history AS gap
    FROM kinds WINDOW history AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT from_kind, to_kind, count(*) AS pairs, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_kind) AS share
FROM steps WHERE gap < 1800 GROUP BY from_kind, to_kind
"""


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items most often viewed directly after each item."""
    return journeys.next_viewed_items(BEHAVIOR.load(spark, data_dir))


ITEM_MOVES_SQL = """
SELECT item_id, next_item_id, count(*) AS moves
FROM (SELECT item_id, lead(item_id) OVER history AS next_item_id,
             lead(epoch_s) OVER history - epoch_s AS gap
      FROM behavior_events
      WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
      WINDOW history AS (PARTITION BY user_id ORDER BY epoch_s, seq))
WHERE gap < 1800 AND item_id <> next_item_id GROUP BY ALL
"""
NEXT_VIEWED_ITEMS_SQL = f"""
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id)::INT AS next_rank,
       next_item_id, moves
FROM ({ITEM_MOVES_SQL}) QUALIFY next_rank <= 3
"""


def item_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items with PageRank over the graph of item-to-item view transitions."""
    return journeys.item_pagerank(BEHAVIOR.load(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from view to cart or favourite to purchase, per category."""
    return journeys.purchase_funnel(BEHAVIOR.load(spark, data_dir))


PURCHASE_FUNNEL_SQL = """
WITH journeys AS (
    SELECT category_id, min(epoch_s) FILTER (behavior = 'pv') AS viewed_s,
           list(epoch_s) FILTER (behavior IN ('cart', 'fav')) AS marks,
           max(epoch_s) FILTER (behavior = 'buy') AS last_buy_s
    FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY user_id, item_id, category_id
)
SELECT category_id, count(*) AS viewed, count(marked_s) AS shortlisted,
       count(*) FILTER (last_buy_s >= marked_s) AS bought
FROM (SELECT *, list_min([s FOR s IN marks IF s >= viewed_s]) AS marked_s FROM journeys)
WHERE viewed_s IS NOT NULL GROUP BY category_id
"""


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the behaviour events and report whether each cart addition converts within an hour."""
    return replay(spark, data_dir, shopping.abandoned_carts_job, BEHAVIOR)


CART_OUTCOMES_SQL = """
SELECT cart.seq, cart.user_id, cart.item_id, epoch_ms(cart.epoch_s * 1000) AS cart_ts,
       epoch_ms(min(buy.epoch_s) * 1000) AS buy_ts,
       if(buy_ts IS NULL, 'abandoned', 'bought') AS status
FROM behavior_events AS cart
LEFT JOIN behavior_events AS buy
  ON buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
 AND buy.epoch_s - cart.epoch_s BETWEEN 0 AND 3599
WHERE cart.behavior = 'cart'
  AND cart.user_id IS NOT NULL AND cart.item_id IS NOT NULL AND cart.epoch_s IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def signup_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a purchase directly follows each sign-up within 15 hours.

    An example of applying the timeout pattern to another table, with its own key and conditions.
    """
    # Deduplicate first: exact duplicates have no tiebreaker, and all but the last would be interrupted.
    events = materialize(load_site_events(spark, data_dir).distinct(), "site-events")
    outcomes = match_or_timeout(
        events,
        keys=["user_id"],
        first=F.col("event_type") == "signup",
        then=F.col("event_type") == "purchase",
        within="15 hours",
        time="ts",
        tiebreak=["event_id", "event_type"],
    )
    uninterrupted = outcomes.filter(F.col("status") != INTERRUPTED)
    return uninterrupted.select("event_id", "user_id", "status", "gap_us")


SIGNUP_TIMEOUTS_SQL = """
WITH steps AS (
    SELECT *, lead(event_type) OVER history AS next_type,
           epoch_us(lead(ts) OVER history) - epoch_us(ts) AS gap,
           coalesce(gap < 54000000000, false) AS in_time
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
)
SELECT event_id, user_id, if(in_time, 'success', 'timeout') AS status,
       if(in_time, gap, NULL) AS gap_us
FROM steps WHERE event_type = 'signup' AND (NOT in_time OR next_type = 'purchase')
"""
