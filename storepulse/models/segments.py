"""Behavioral user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.storage.scratch import materialize

_BEHAVIOR_BY_FEATURE = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def visitor_segments(
    events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's view, cart, favourite and purchase counts and k-means ``segment_id``.

    Counts are log-transformed so that outliers such as crawlers do not form their own segment.
    Users with identical counts are collapsed into one weighted point for training.
    """
    counts = (
        F.count_if(F.col("behavior") == behavior).alias(name)
        for name, behavior in _BEHAVIOR_BY_FEATURE.items()
    )
    by_user = events.filter(all_present("user_id")).groupBy("user_id")
    users = materialize(by_user.agg(*counts), "users")
    if users.isEmpty():
        return users.withColumn("segment_id", F.lit(0))
    features = array_to_vector(F.array(*map(F.log1p, _BEHAVIOR_BY_FEATURE))).alias(
        "features"
    )
    weighted_points = materialize(
        users.groupBy(*_BEHAVIOR_BY_FEATURE).count(), "points"
    ).select(features, "count")
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        weightCol="count",
        predictionCol="segment_id",
    )
    return (
        kmeans.fit(weighted_points)
        .transform(users.select("*", features))
        .drop("features")
    )
