"""Persisted HyperLogLog sketches for estimating unique visitors without rescanning the events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses.traffic import SKETCH_SIZE_LOG2, views
from storepulse.functions.durations import HOUR
from storepulse.functions.times import period_start, utc_date
from storepulse.storage.scratch import scratch_scope
from storepulse.storage.tables import TableStore

_GROUP_KEYS = ("window_start", "category_id")


class VisitorSketches:
    """One HyperLogLog sketch of at most 16 KiB per hour and category, stored under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self._store = TableStore(spark, output)

    def apply(self, events: DataFrame) -> None:
        """Merge visitors into the stored sketches. Tolerates out-of-order and duplicate events."""
        sketches = (
            views(events, "user_id")
            .withColumn("window_start", period_start("ts", HOUR))
            .groupBy(*_GROUP_KEYS)
            .agg(F.hll_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch"))
        )
        with scratch_scope(), self._store.step():
            self._store.merge(
                "sketches", sketches, utc_date("window_start"), _merge_sketches
            )

    def read(self) -> DataFrame | None:
        """Return estimated unique visitors by day and overall, per category and site-wide."""
        if (sketches := self._store.read("sketches")) is None:
            return None
        sketches_with_date = sketches.withColumn("event_date", utc_date("window_start"))
        totals = sketches_with_date.cube("event_date", "category_id").agg(
            F.when(F.grouping("event_date") == 0, "day")
            .otherwise("all")
            .alias("grain"),
            F.when(F.grouping("category_id") == 0, "category")
            .otherwise("site")
            .alias("scope"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
        return totals.select("grain", "event_date", "scope", "category_id", "visitors")


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy(*_GROUP_KEYS).agg(F.hll_union_agg("sketch").alias("sketch"))
