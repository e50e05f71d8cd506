"""The current state of every order, merged incrementally from batches of order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses.orders import is_create, is_pay
from storepulse.functions.conditions import all_present
from storepulse.operators.lookup import lookup
from storepulse.storage.tables import TableStore


class OrderStates:
    """An order state table with one row per order, stored under ``output``.

    Every state field is a sum, or a min or max ordered by event time and ``seq``. A late event
    therefore never overwrites newer state, and the result is independent of batch boundaries.
    Each batch stores only its partial aggregates, which are merged on read.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._store = TableStore(spark, output)

    def apply(self, orders: DataFrame) -> None:
        """Merge the next batch. Batches must be applied in arrival (``seq``) order.

        Rows at or below the ``seq`` high-water mark are skipped, so replaying all or part of a
        batch is a no-op. For events with a ``file_name``, both rules apply per file.
        """
        store = self._store
        if "file_name" not in orders.columns:
            orders = orders.withColumn("file_name", F.lit(None).cast("string"))
        if (applied_offsets := store.read("applied")) is not None:
            orders = lookup(
                orders,
                _get_max_seq_per_file(applied_offsets).toDF("file_name", "applied"),
                ["file_name"],
            )
            orders = orders.filter(
                F.col("applied").isNull() | (F.col("seq") > F.col("applied"))
            )
        states = orders.filter(all_present("order_id", "ts")).select(
            "order_id",
            F.when(is_create(), F.col("ts")).alias("create_ts"),
            F.when(is_pay(), F.struct("ts", "seq", "tx_id")).alias("pay"),
            F.struct("ts", "seq", "event_type").alias("last"),
            F.lit(1).alias("events"),
        )
        with store.step():
            store.accumulate("orders", states, _merge_states)
            store.accumulate(
                "applied", orders.select("file_name", "seq"), _get_max_seq_per_file
            )

    def read(self) -> DataFrame | None:
        """Return each order's creation, first payment and last event, or None before any batch."""
        if (states := self._store.read("orders")) is None:
            return None
        return _merge_states(states).select(
            "order_id",
            "create_ts",
            F.col("pay.ts").alias("pay_ts"),
            "pay.tx_id",
            F.col("last.event_type").alias("last_event_type"),
            F.col("last.ts").alias("last_ts"),
            "events",
        )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"),
        F.min("pay").alias("pay"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )


def _get_max_seq_per_file(positions: DataFrame) -> DataFrame:
    return positions.groupBy("file_name").agg(F.max("seq").alias("seq"))
