"""Next-day page view forecasts by category and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.traffic import views
from storepulse.functions.durations import DAY, HOUR
from storepulse.functions.times import period_index, period_start
from storepulse.models.training import with_epoch_day
from storepulse.storage.scratch import materialize

HOURS_PER_DAY = 24


def page_view_forecast(events: DataFrame) -> DataFrame:
    """Forecast the latest day from prior days, alongside actual and previous-day views.

    The forecast is the site-wide hour-of-day seasonality times a per-category level. The level is
    a median over past hours, so short spikes, such as from a bestseller, are not projected forward.
    """
    page_views = views(events, "category_id")
    hourly = page_views.groupBy("category_id", period_start("ts", HOUR).alias("ts"))
    counts = materialize(hourly.agg(F.count("*").alias("views")), "hourly-views")
    hour_of_day = F.pmod(period_index("ts", HOUR), F.lit(HOURS_PER_DAY))
    counts, forecast_day = with_epoch_day(counts.withColumn("hour", hour_of_day))
    history = counts.filter(F.col("day") < forecast_day)
    num_days, total_views = history.agg(F.countDistinct("day"), F.sum("views")).first()
    # Small enough to broadcast: one row per hour of the day.
    seasonality = F.broadcast(
        history.groupBy("hour").agg(F.sum("views").alias("site_views"))
    )

    def sum_views_on(day: int) -> Column:
        return F.sum(F.when(F.col("day") == day, F.col("views")))

    actuals = counts.groupBy("category_id", "hour").agg(
        sum_views_on(forecast_day).alias("actual_views"),
        sum_views_on(forecast_day - 1).alias("previous_day_views"),
    )
    return (
        _category_levels(
            history.join(seasonality, "hour"), num_days * (total_views or 0)
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .join(seasonality, "hour", "left")
        .join(actuals, ["category_id", "hour"], "left")
        .select(
            "category_id",
            F.timestamp_micros(F.col("hour") * HOUR + forecast_day * DAY).alias(
                "window_start"
            ),
            (F.col("level") * F.col("site_views")).alias("predicted_views"),
            "actual_views",
            "previous_day_views",
        )
        .fillna(0)
    )


def _category_levels(history: DataFrame, total_weight: int) -> DataFrame:
    """Compute each category's median ratio to site-wide views, weighted by site-wide views."""
    ratios = history.select(
        "category_id", F.expr("views / site_views").alias("ratio"), F.col("site_views")
    )
    # Represent all of a category's hours without views as a single weighted row.
    zero_rows = ratios.groupBy("category_id").agg(
        F.lit(0.0), total_weight - F.sum("site_views")
    )
    median = F.percentile("ratio", 0.5, F.col("site_views"))
    return ratios.union(zero_rows).groupBy("category_id").agg(median.alias("level"))
