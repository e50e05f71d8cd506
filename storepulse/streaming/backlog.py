"""Buffer a streaming job's rows until the watermark passes them.

Each micro-batch is written once, as a partition named after its event-time range. Later batches
read only the partitions that overlap the intervals they need, and expired partitions are dropped
whole. Data is never rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.storage.tables import TableStore
from storepulse.streaming.intake import END_OF_TIME, Arrival


class Backlog:
    """An event buffer backed by the job's table ``name``. Timestamps are in epoch microseconds."""

    def __init__(self, tables: TableStore, name: str):
        self._tables = tables
        self._name = name

    def with_held(self, df: DataFrame, *intervals: tuple[int, int]) -> DataFrame:
        """Union ``df`` with the buffered partitions that overlap the half-open ``intervals``.

        Partitions are read whole, so the result may include events outside the intervals.
        """
        overlapping = [
            name
            for name, (earliest, latest) in self._partitions().items()
            if any(earliest < end and start <= latest for start, end in intervals)
        ]
        return self._tables.extended(self._name, df, overlapping) if overlapping else df

    def advance(self, arrival: Arrival, cutoff: int) -> None:
        """Buffer the new events and evict partitions that lie entirely before ``cutoff``."""
        expired = [
            name for name, (_, latest) in self._partitions().items() if latest < cutoff
        ]
        self._tables.drop_partitions(self._name, expired)
        if arrival.latest >= cutoff and arrival.earliest < END_OF_TIME:
            # Clamp to the previous watermark so buffered late rows are due when it next advances.
            bounds = (
                max(ts, arrival.was_settled)
                for ts in (arrival.earliest, arrival.latest)
            )
            name = "_".join(map(str, (*bounds, arrival.batch)))
            self._tables.replace_partitions(self._name, arrival.events, F.lit(name))

    def _partitions(self) -> dict[str, list[int]]:
        names = self._tables.partitions(self._name)
        return {name: [int(ts) for ts in name.split("_")[:2]] for name in names}
