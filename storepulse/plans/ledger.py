"""Daily close: a ledger of open transactions that are still missing a payment or a receipt."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.analyses.payments import (
    MATCHED,
    NO_PAYMENT,
    NO_RECEIPT,
    PAYMENT,
    union_payments_and_receipts,
)
from storepulse.functions.times import utc_date
from storepulse.operators.screening import screen
from storepulse.sources.deliveries import split_by_date
from storepulse.storage.scratch import materialize, scratch_scope
from storepulse.storage.tables import TableStore

_LEDGER_TABLE = "ledger"
_SETTLED_TABLE = "settled"


class TransactionLedger:
    """Open transactions, partitioned by close date and stored under ``output``.

    Each partition is an end-of-day snapshot of the open transactions. A second table stores only
    the IDs matched on each date, which must never be reopened. A daily close scans those IDs, but
    shuffles only the few that may reappear on the date being closed.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._store = TableStore(spark, output)

    def apply(self, orders: DataFrame, receipts: DataFrame) -> None:
        """Close each date in the input in chronological order. The input must cover complete days.

        A date can be reprocessed. If its events have changed, later dates must be reprocessed too.
        """
        unmatched_status = F.when(F.col("side") == PAYMENT, NO_RECEIPT).otherwise(
            NO_PAYMENT
        )
        events = union_payments_and_receipts(orders, receipts).select(
            utc_date("ts").alias("close_date"),
            "tx_id",
            unmatched_status.alias("status"),
            F.col("ts").alias("first_ts"),
        )
        for day, daily_events in split_by_date(events, "close_date"):
            with scratch_scope(), self._store.step():
                self._close(day, daily_events)

    def read(self) -> DataFrame:
        """Return the open transactions per close date, with the days since their first event."""
        ledger = self._store.read(_LEDGER_TABLE)
        if ledger is None:
            schema = "close_date date, tx_id string, status string, first_ts timestamp"
            ledger = self._store.spark.createDataFrame([], schema)
        age_days = F.datediff("close_date", utc_date("first_ts"))
        return ledger.withColumn("age_days", age_days)

    def _close(self, day: date, events: DataFrame) -> None:
        store = self._store
        is_settled = F.col("status") == MATCHED
        closed_dates = store.progress.get("dates", [])
        if prior_dates := [
            closed_date for closed_date in closed_dates if closed_date < day.isoformat()
        ]:
            settled_ids, _ = screen(
                store.read(_SETTLED_TABLE, prior_dates), events, "tx_id"
            )
            open_transactions = store.read(_LEDGER_TABLE, prior_dates[-1:])
            events = open_transactions.unionByName(
                events.join(settled_ids, "tx_id", "left_anti")
            )
        status = (
            F.when(F.every(F.col("status") == NO_RECEIPT), NO_RECEIPT)
            .when(F.every(F.col("status") == NO_PAYMENT), NO_PAYMENT)
            .otherwise(MATCHED)
        )
        snapshot = events.groupBy(F.lit(day).alias("close_date"), "tx_id").agg(
            status.alias("status"), F.min("first_ts").alias("first_ts")
        )
        snapshot = materialize(snapshot, "close")
        updates = {
            _LEDGER_TABLE: snapshot.filter(~is_settled),
            _SETTLED_TABLE: snapshot.filter(is_settled)[["tx_id"]],
        }
        for table, df in updates.items():
            store.drop_partitions(table, {day.isoformat()} & {*store.partitions(table)})
            store.replace_partitions(table, df, F.lit(day))
        store.record(dates=sorted({*closed_dates, day.isoformat()}))
