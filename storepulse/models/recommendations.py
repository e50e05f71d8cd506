"""Item recommendations based on each user's category affinity.

A user's next view is modelled as a mixture: either they pick a category in proportion to their
own history and then a popular item in it, or they pick a globally popular item. The ranking within
a category is the same for all users. A user's best unseen items are therefore in the top
``n + seen`` of one of their categories or of the global ranking, so scoring only those is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.traffic import views
from storepulse.models.training import with_epoch_day
from storepulse.operators.lookup import lookup
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import Sequences, running_sum
from storepulse.storage.scratch import materialize

# Each item is ranked in two groups (the ``shelf`` column): its category and the global group.
# These two sentinel group ids are outside the range of category ids.
_GLOBAL_GROUP_ID = 2**32
_UNCATEGORIZED_GROUP_ID = 2**32 + 1
_RANKS_PER_ROW = 1_000


def item_recommendations(
    events: DataFrame, n: int = 10, own_taste: float = 0.5
) -> DataFrame:
    """Recommend each user's top ``n`` unseen items for the latest day.

    Only views before that day are used. ``own_taste`` is the weight of category affinity relative
    to global popularity, and ``score`` is the modelled probability that the item is viewed next.
    """
    if not 0 <= own_taste <= 1:
        raise ValueError(f"own_taste must lie from 0 to 1: {own_taste}")
    dated_views, latest_day = with_epoch_day(views(events, "user_id", "item_id"))
    history = materialize(
        dated_views.filter(F.col("day") < latest_day)
        .select("user_id", "item_id", "category_id", "day")
        .distinct(),
        "history",
    )
    item_ranks = materialize(_rank_item_popularity(history), "shelves")
    seen = history.select("user_id", "item_id").distinct()

    candidates = _explode_candidate_ranks(_user_affinities(seen, item_ranks), n).join(
        item_ranks, ["shelf", "place"]
    )
    category_score = F.expr(f"if(shelf = {_GLOBAL_GROUP_ID}, 0, taste * shelf_share)")
    score = own_taste * category_score + (1 - own_taste) * F.col("shop_share")
    unseen = (
        candidates.groupBy("user_id", "item_id")
        .agg(F.max(score).alias("score"))
        .join(seen, ["user_id", "item_id"], "left_anti")
    )
    ranked = top_n(unseen, ["user_id"], "score", "item_id", n, "item_rank")
    return ranked.select("user_id", "item_rank", "item_id", "score")


def _rank_item_popularity(history: DataFrame) -> DataFrame:
    """Rank items by category and globally, with their share of group and global popularity."""
    viewers = history.groupBy("item_id", "category_id", "day").agg(
        F.count("*").alias("viewers")
    )
    # Summing square roots favours items with steady daily traffic over those with a single spike.
    items = viewers.groupBy("item_id").agg(
        (F.sum(F.sqrt("viewers").cast("decimal(20, 6)")) ** 2).alias("appeal"),
        F.max_by("category_id", F.struct("viewers", "category_id")).alias(
            "category_id"
        ),
    )
    group_ids = F.array(
        F.coalesce("category_id", F.lit(_UNCATEGORIZED_GROUP_ID)),
        F.lit(_GLOBAL_GROUP_ID),
    )
    group_items = materialize(
        items.withColumn("shelf", F.explode(group_ids)).withColumn(
            "order", -F.col("appeal")
        ),
        "stock",
    )
    group_totals = group_items.groupBy("shelf").agg(F.sum("appeal").alias("total"))
    global_total = (
        group_items.filter(F.col("shelf") == _GLOBAL_GROUP_ID)
        .agg(F.sum("appeal"))
        .scalar()
    )
    sequences = Sequences.of(group_items, ["shelf"], ["order", "item_id"])
    ranked = sequences.scan(place=running_sum(F.lit(1)))
    return lookup(ranked.rows, group_totals, ["shelf"]).select(
        "shelf",
        "place",
        "item_id",
        (F.col("appeal") / F.col("total")).alias("shelf_share"),
        (F.col("appeal") / global_total).alias("shop_share"),
    )


def _user_affinities(seen: DataFrame, item_ranks: DataFrame) -> DataFrame:
    """Count the items ``seen`` per user and group, and their share of the user's total."""
    seen_with_groups = seen.join(item_ranks.select("item_id", "shelf"), "item_id")
    counts = seen_with_groups.groupBy("user_id", "shelf").agg(
        F.count("*").alias("seen")
    )
    totals = seen.groupBy("user_id").agg(F.count("*").alias("total"))
    return lookup(counts, totals, ["user_id"]).withColumn(
        "taste", F.expr("seen / total")
    )


def _explode_candidate_ranks(affinities: DataFrame, n: int) -> DataFrame:
    """Emit one row per rank from 1 to ``seen + n``, in chunks to avoid skew from crawlers."""
    max_rank = F.col("seen") + n
    chunk_end = F.least(F.col("start") + _RANKS_PER_ROW - 1, max_rank)
    return (
        affinities.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("user_id", "start")
        .withColumn("place", F.explode(F.sequence("start", chunk_end)))
    )
