"""Hourly traffic per category, updated incrementally as log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses.traffic import views
from storepulse.functions.durations import HOUR
from storepulse.functions.times import period_start
from storepulse.plans.ingest import quarantine
from storepulse.sources.logs import BEHAVIOR_LOG, get_valid_events
from storepulse.storage.scratch import materialize, scratch_scope
from storepulse.storage.tables import TableStore

_GROUP_KEYS = ("window_start", "category_id")


class HourlyTraffic:
    """View counts and exact unique visitors per hour and category, stored under ``output``.

    Distinct counts are not additive across batches, so per-user view counts are stored too.
    Both tables and the list of processed files are updated in a single commit.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._store = TableStore(spark, output)

    def apply(self, lines: DataFrame) -> None:
        """Merge a batch of complete log files, rewriting only the affected hourly partitions.

        Files that were already processed are skipped, and malformed lines are quarantined.
        """
        store = self._store
        if (processed_files := store.read("files")) is not None:
            lines = lines.join(processed_files, "file_name", "left_anti")
        hour = F.unix_seconds("window_start")
        with scratch_scope(), store.step():
            parsed = materialize(BEHAVIOR_LOG.parse_to_store(lines), "parsed")
            quarantine(BEHAVIOR_LOG, parsed, self._output)
            new_views = views(get_valid_events(parsed)).withColumns(
                {"window_start": period_start("ts", HOUR), "views": F.lit(1)}
            )
            visits = store.merge(
                "visits", _sum_views_per_user(new_views), hour, _sum_views_per_user
            )
            aggregates = F.sum("views").alias("views"), F.count("*").alias("visitors")
            store.replace_partitions(
                "traffic", visits.groupBy(*_GROUP_KEYS).agg(*aggregates), hour
            )
            store.accumulate("files", parsed.select("file_name"), DataFrame.distinct)

    def read(self) -> DataFrame | None:
        """Return the traffic table, or None before the first batch."""
        return self._store.read("traffic")


def _sum_views_per_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_GROUP_KEYS, "user_id").agg(F.sum("views").alias("views"))
