"""Next-day purchase propensity based on browsing history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.functions.durations import DAY, HOUR
from storepulse.models.training import with_epoch_day, with_probability
from storepulse.sources.feeds import BEHAVIOR
from storepulse.storage.scratch import materialize


def purchase_propensity(events: DataFrame, training_days: int = 2) -> DataFrame:
    """Return each known user's purchase probability for the latest day and the ``bought`` label.

    The model is trained on user feature snapshots taken at the start of each of the preceding
    ``training_days``, labeled by whether the user bought that day. The scoring day is held out.
    """
    dated_events, scoring_day = with_epoch_day(
        events.filter(all_present("user_id", "ts"))
    )
    behaviors = BEHAVIOR.known_kinds
    daily_activity = dated_events.groupBy("user_id", "day").agg(
        F.max("ts").alias("last_ts"),
        *(
            F.count_if(F.col("behavior") == behavior).alias(behavior)
            for behavior in behaviors
        ),
    )
    target_days = F.sequence(F.lit(scoring_day - training_days), F.lit(scoring_day))
    features = _feature_aggregates(behaviors)
    snapshots = materialize(
        daily_activity.withColumn("target", F.explode(target_days))
        .groupBy("user_id", "target")
        .agg(
            F.min("day").alias("first_day"),
            F.bool_or((F.col("day") == F.col("target")) & (F.col("buy") > 0)).alias(
                "label"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(F.col("first_day") < F.col("target")),
        "snapshots",
    )
    is_holdout = F.col("target") == scoring_day
    scored = with_probability(
        snapshots.filter(is_holdout), snapshots.filter(~is_holdout), [*features]
    )
    return scored.select("user_id", "score", F.col("label").alias("bought"))


def _feature_aggregates(behaviors: tuple[str, ...]) -> dict[str, Column]:
    """Build feature aggregations over a user's activity before the target day.

    Counts are normalized per day so that they are comparable across short and long histories.
    """
    days_ago = F.col("target") - F.col("day")
    last_seen = F.max(F.when(days_ago > 0, F.unix_micros("last_ts")))
    features = {
        "hours_away": F.log1p((F.col("target") * F.lit(DAY) - last_seen) / HOUR)
    }
    for behavior in behaviors:
        total = F.sum(F.when(days_ago > 0, F.col(behavior)))
        features[f"{behavior}_per_day"] = F.log1p(F.try_divide(total, F.max(days_ago)))
        features[f"{behavior}_yesterday"] = F.log1p(
            F.sum(F.when(days_ago == 1, F.col(behavior)).otherwise(0))
        )
    return features
