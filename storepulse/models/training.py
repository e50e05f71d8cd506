"""Shared training helpers for holding out the latest day and fitting a classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.durations import DAY
from storepulse.functions.times import period_index

REGULARIZATION = 0.01


def with_epoch_day(events: DataFrame) -> tuple[DataFrame, int]:
    """Return the events with a UTC epoch ``day`` column, and the latest day (0 if empty)."""
    dated_events = events.withColumn("day", period_index("ts", DAY))
    return dated_events, dated_events.agg(F.max("day")).first()[0] or 0


def with_probability(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its predicted probability as ``score``.

    Unless ``label`` has both classes, no model is fit and all rows get the smoothed positive rate.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if positives in (0, total):
        return df.withColumn("score", F.lit((positives + 1) / (total + 2)))
    feature_vector = array_to_vector(F.array(*features).cast("array<double>")).alias(
        "features"
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(
        train_df.select(feature_vector, F.col("label").cast("double"))
    )
    # Score directly from the coefficients: the model references its session, which cannot be
    # serialized to tasks once it has observed any metrics.
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return df.withColumn("score", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))))
