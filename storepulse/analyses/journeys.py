"""User journey analyses: sessions, transitions, funnels and cart abandonment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.analyses.traffic import views
from storepulse.functions.conditions import all_present
from storepulse.functions.durations import Duration, positive_micros
from storepulse.functions.times import micros_between, period_index
from storepulse.operators.asof import asof_join
from storepulse.operators.graphs import page_rank
from storepulse.operators.patterns import funnel
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import Sequences, previous_row
from storepulse.sources.feeds import BEHAVIOR


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a session."""
    return [
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
    ]


def user_sessions(events: DataFrame, gap: Duration = "30 minutes") -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than ``gap``.

    A period of length ``gap`` cannot contain such a gap, so events are pre-aggregated per period.
    This leaves only a few rows per user and day to sort, even for crawlers.
    """
    gap_micros = positive_micros(gap)
    periods = (
        events.filter(all_present("user_id", "ts"))
        .groupBy("user_id", period_index("ts", gap_micros).alias("period"))
        .agg(*session_aggregates())
    )
    by_user = Window.partitionBy("user_id").orderBy("period")
    idle_micros = micros_between(F.lag("session_end").over(by_user), "session_start")
    return (
        periods.withColumn("after_break", idle_micros > gap_micros)
        .withColumn("session", F.count_if("after_break").over(by_user))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(metric).alias(metric) for metric in ("events", "views", "buys")),
        )
        .drop("session")
    )


def behavior_transitions(
    events: DataFrame, within: Duration = "30 minutes"
) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutive behaviour types."""
    behavior = F.col("behavior")
    kind = F.when(behavior.isin(*BEHAVIOR.known_kinds), behavior).otherwise("other")
    from_total = F.sum("pairs").over(Window.partitionBy("from_kind"))
    return (
        _with_previous_event(
            events.withColumn("to_kind", kind), "to_kind", "from_kind", within
        )
        .groupBy("from_kind", "to_kind")
        .agg(F.count("*").alias("pairs"), F.countDistinct("user_id").alias("users"))
        .withColumn("share", F.col("pairs") / from_total)
    )


def item_transitions(events: DataFrame, within: Duration = "30 minutes") -> DataFrame:
    """Count transitions (``moves``) between different items that users view consecutively."""
    item_views = views(events, "item_id").withColumnRenamed("item_id", "next_item_id")
    return (
        _with_previous_event(item_views, "next_item_id", "item_id", within)
        .filter(F.col("item_id") != F.col("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(F.count("*").alias("moves"))
    )


def next_viewed_items(
    events: DataFrame, within: Duration = "30 minutes", n: int = 3
) -> DataFrame:
    """Return the ``n`` items most often viewed immediately after each item."""
    ranked = top_n(
        item_transitions(events, within),
        ["item_id"],
        "moves",
        "next_item_id",
        n,
        "next_rank",
    )
    return ranked.select("item_id", "next_rank", "next_item_id", "moves")


def item_pagerank(
    events: DataFrame,
    within: Duration = "30 minutes",
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Compute the PageRank of every viewed item over the weighted item transition graph."""
    items = views(events, "user_id", "item_id").select("item_id").distinct()
    edges = item_transitions(events, within).toDF("source", "target", "weight")
    return page_rank(items, edges, damping, tolerance).withColumnRenamed(
        "node", "item_id"
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count user-item pairs per category at each funnel stage: viewed, shortlisted, bought."""
    behavior = F.col("behavior")
    stages = {
        "viewed": behavior == "pv",
        "shortlisted": behavior.isin("cart", "fav"),
        "bought": behavior == "buy",
    }
    journeys = funnel(events, ["user_id", "item_id", "category_id"], stages)
    return journeys.groupBy("category_id").agg(
        *(F.count(name).alias(name) for name in stages)
    )


def cart_outcomes(events: DataFrame, within: Duration = "1 hour") -> DataFrame:
    """Label each cart addition ``bought`` if the user buys the item in time, else ``abandoned``."""
    within_micros = positive_micros(within)
    join_keys = ["user_id", "item_id"]
    valid_events = events.filter(all_present(*join_keys, "ts"))
    carts = valid_events.filter(F.col("behavior") == "cart").select(
        "seq", *join_keys, "ts"
    )
    purchases = valid_events.filter(F.col("behavior") == "buy").select(*join_keys, "ts")
    is_converted = micros_between("ts", "buy.ts") < within_micros
    return asof_join(carts, purchases, join_keys, at=F.col("ts"), after="buy").select(
        "seq",
        *join_keys,
        F.col("ts").alias("cart_ts"),
        F.when(is_converted, F.col("buy.ts")).alias("buy_ts"),
        F.when(is_converted, "bought").otherwise("abandoned").alias("status"),
    )


def _with_previous_event(
    events: DataFrame, column: str, prev_column: str, within: Duration
) -> DataFrame:
    """Lag ``column`` per user as ``prev_column``, keeping pairs less than ``within`` apart."""
    within_micros = positive_micros(within)
    valid_events = events.filter(all_present("user_id", "ts")).select(
        "user_id", "ts", "seq", column
    )
    lagged = (
        Sequences.of(valid_events, ["user_id"], ["ts", "seq"])
        .scan(last=previous_row("ts", column))
        .rows
    )
    transitions = lagged.filter(micros_between("last.ts", "ts") < within_micros)
    return transitions.select(
        "user_id", F.col("last")[column].alias(prev_column), column
    )
