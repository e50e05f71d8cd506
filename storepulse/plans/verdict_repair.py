"""Reconciliation of published order verdicts against the full event history.

A streaming job drops events that arrive too late. As a result it misses some verdicts, and reports
a false timeout for an order whose payment was dropped. This job detects and corrects both cases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.analyses.orders import order_timeouts
from storepulse.functions.durations import Duration
from storepulse.storage.scratch import materialize, scratch_scope
from storepulse.storage.tables import TableStore

VERDICTS_TABLE = "verdicts"
AUDIT_TABLE = "corrections"
_CREATION_KEY = ["seq", "order_id", "create_ts"]


def repair_verdicts(
    orders: DataFrame,
    output: str,
    within: Duration = "15 seconds",
    live: DataFrame | None = None,
) -> DataFrame:
    """Reconcile the ``verdicts`` table under ``output`` with ``orders``; return the corrections.

    ``live`` is the output of a streaming job. If given, it replaces the table, with all previous
    corrections applied. New corrections are appended to the ``corrections`` table in the same
    commit, tagged with their ``repair`` number. Idempotent: a rerun finds no new corrections.
    """
    store = TableStore(orders.sparkSession, output)
    current = (
        store.read(VERDICTS_TABLE)
        if live is None
        else live.select(*_CREATION_KEY, "status")
    )
    if current is None:
        raise ValueError(
            f"{output} holds no verdicts yet, so the live ones must be given"
        )
    if live is not None and (prior_corrections := store.read(AUDIT_TABLE)) is not None:
        latest_status = F.max_by("final_status", "repair").alias("final_status")
        current = _apply_corrections(
            current, prior_corrections.groupBy(*_CREATION_KEY).agg(latest_status)
        )

    repair_id = F.lit(len(store.partitions(AUDIT_TABLE)) + 1)
    with scratch_scope(), store.step():
        corrections = materialize(
            _diff_verdicts(current, order_timeouts(orders, within)), "repair"
        )
        if live is not None or not corrections.isEmpty():
            store.replace(VERDICTS_TABLE, _apply_corrections(current, corrections))
        audit_records = store.replace_partitions(
            AUDIT_TABLE, corrections.withColumn("repair", repair_id), repair_id
        )
    return audit_records.drop("repair")


def _diff_verdicts(live: DataFrame, final: DataFrame) -> DataFrame:
    live_status = F.col("live_status")
    final_status = F.col("final_status")
    action = (
        F.when(live_status.isNull(), "add")
        .when(final_status.isNull(), "withdraw")
        .otherwise("replace")
    )
    return (
        live.withColumnRenamed("status", "live_status")
        .join(final.withColumnRenamed("status", "final_status"), _CREATION_KEY, "full")
        .filter(~live_status.eqNullSafe(final_status))
        .withColumn("action", action)
    )


def _apply_corrections(verdicts: DataFrame, corrections: DataFrame) -> DataFrame:
    updates = corrections.select(*_CREATION_KEY, F.col("final_status").alias("status"))
    unchanged = verdicts.join(corrections, _CREATION_KEY, "left_anti")
    return unchanged.unionByName(updates.filter(F.col("status").isNotNull()))
