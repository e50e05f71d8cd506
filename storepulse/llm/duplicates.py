"""Shared deduplication helpers: select each group's canonical row and drop its duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import text_or_empty
from storepulse.operators.screening import screen
from storepulse.storage.scratch import materialize


def row_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or reused for other text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def precedence() -> Column:
    """Build a unique sort key ordered by id, nulls last. Nondeterministic until materialized."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        row_key(),
        F.monotonically_increasing_id().alias("serial"),
    ).alias("precedence")


def duplicate_group_aggregates() -> list[Column]:
    """Return aggregates for a group's first row by precedence (``keeper``) and ``group_size``."""
    return [F.min("precedence").alias("keeper"), F.count("*").alias("group_size")]


def dedup_result_columns() -> list[Column]:
    """Return the output columns derived from a row's ``precedence`` and its group aggregates."""
    return [
        F.col("precedence.row_key.doc_id").alias("doc_id"),
        F.col("keeper.row_key.doc_id").alias("keep_id"),
        F.col("group_size"),
        (F.col("precedence.serial") == F.col("keeper.serial")).alias("kept"),
        F.col("precedence.row_key").alias("row_key"),
    ]


def deduplicate_documents(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the canonical document of each group in ``dedup_results``, with all its columns.

    Among rows with the same id and text, keep the one with the lowest hash over all columns.
    """
    duplicate_keys = (
        dedup_results.filter(F.col("group_size") > 1)
        .groupBy("doc_id", "row_key")
        .agg(F.bool_or("kept").alias("stays"), F.bool_and("kept").alias("untouched"))
    )
    duplicate_keys = materialize(duplicate_keys.filter(~F.col("untouched")), "affected")
    candidates, unaffected = screen(documents, duplicate_keys, "doc_id")
    deduplicated = (
        candidates.select(row_key(), F.struct("*").alias("row"))
        .groupBy("row_key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
        .join(duplicate_keys.filter(~F.col("stays")), "row_key", "left_anti")
    )
    return unaffected.union(deduplicated.select("row.*"))
