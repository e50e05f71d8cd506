"""As-of joins: match each row to the nearest row in time with the same key in another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.operators.sequences import Sequences, latest, next_non_null


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: Column,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Join each left row to the right rows nearest to timestamp ``at``, with no tolerance limit.

    Column ``before`` gets the latest right row with ``ts <= at`` and column ``after`` the earliest
    with ``ts >= at``. Each is a struct of ``ts`` and the other non-key columns, or null. Ties on key
    and timestamp go to the right row that sorts first by those other columns. Null keys and
    timestamps never match.

    Both tables are unioned into one ordered sequence per key, so the cost is linear in the row
    count regardless of duplicate join keys.
    """
    if before is None and after is None:
        raise ValueError("name a result column with `before`, `after` or both")
    left_rows = left.withColumns(
        {
            "_at": at,
            # On equal timestamps, left rows sort after right rows, except in forward-only joins.
            "_side": F.lit(1 if before else -1),
            "_spread": F.xxhash64(*left.columns),
        }
    )
    value_columns = [name for name in right.columns if name not in (*keys, "ts")]
    right_rows = right.filter(all_present(*keys, "ts")).select(
        *keys,
        F.col("ts").alias("_at"),
        F.lit(0).alias("_side"),
        F.struct("ts", *value_columns).alias("_target"),
    )
    target = F.col("_target")
    if value_columns:
        deduped_right = right_rows.groupBy(*keys, "_at", "_side").agg(
            F.min(target).alias("_target")
        )
    else:
        deduped_right = right_rows.distinct()
    sequences = Sequences.of(
        left_rows.unionByName(deduped_right, allowMissingColumns=True),
        keys,
        ["_at", "_side", "_spread"],
        sized_by=left_rows.unionByName(right_rows, allowMissingColumns=True),
    )
    scans = ((before, latest(target)), (after, next_non_null(target)))
    scanned = sequences.scan(**{name: scan for name, scan in scans if name})
    joined = scanned.rows.filter(F.col("_side") != 0)
    if before and after:
        exact_match = F.when(F.col(before).ts == F.col("_at"), F.col(before))
        joined = joined.withColumn(after, F.coalesce(exact_match, after))
    if after:
        joined = joined.withColumn(
            after, F.when(F.col("_at").isNotNull(), F.col(after))
        )
    return joined.drop("_at", "_side", "_spread", "_target")
