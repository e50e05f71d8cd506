"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is pre-aggregated into a run with one entry per content signature. Each round
merges ``fan_in`` adjacent runs, as in a binomial reduction, keeping the entry with the smallest id
among duplicates. Runs are partitioned by digest prefix (``lane``), so even the final merge is
distributed across the cluster. A merge sees at most ``fan_in`` entries for any text, regardless
of how many duplicates it has.

To guard against digest collisions, entries at every level merge only if their length and an
independent second hash also match. A final pass compares the actual texts within each group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.parameters import require_positive_int
from storepulse.llm.duplicates import (
    duplicate_group_aggregates,
    precedence,
    row_key,
    dedup_result_columns,
)
from storepulse.llm.text import evaluate_once, collapse_whitespace, text_or_empty
from storepulse.operators.lookup import lookup
from storepulse.operators.screening import screen
from storepulse.storage.scratch import materialize

LANE_BYTES = 3


def exact_duplicates(
    documents: DataFrame, fan_in: int = 4, rounds: int = 3, compare_texts: bool = True
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the smallest id in the group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and the ``row_key`` required
    by ``deduplicate_documents``. Null and empty texts form one group. Repeated rows count as
    duplicates: exactly one row per group is kept.

    The merge tree has ``fan_in ** rounds`` leaves; any additional partitions share leaves.
    ``compare_texts`` costs a second scan and a shuffle of the candidate duplicates' texts.
    """
    num_leaves = require_positive_int(fan_in, "fan_in") ** require_positive_int(
        rounds, "rounds"
    )
    signatures = documents.select(
        precedence(),
        (F.spark_partition_id() % num_leaves).alias("run"),
        evaluate_once(_normalised_text(), signature).alias("content"),
    )
    signatures = materialize(signatures, "digests")

    runs = signatures.groupBy("run", "content").agg(*duplicate_group_aggregates())
    for _ in range(rounds):
        runs = merge_runs(runs, fan_in)
    grouped = materialize(
        lookup(signatures.drop("run"), runs.drop("run"), ["content"]), "groups"
    )

    if compare_texts:
        grouped = _verify_duplicate_groups(grouped, documents)
    text_sha256 = F.lower(F.hex("content.digest")).alias("text_sha256")
    return grouped.select(*dedup_result_columns(), text_sha256)


def signature(text: Column) -> Column:
    """Return the SHA-256 digest, with the byte length and a second hash as collision checks."""
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("second_hash"),
    )


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge every ``fan_in`` adjacent runs into a single run with one entry per signature."""
    merge_key = "run", "lane", "content"
    merged = (
        runs.withColumn("run", F.floor(F.col("run") / fan_in))
        .withColumn("lane", F.substring("content.digest", 1, LANE_BYTES))
        .repartition("run", "lane")
        .sortWithinPartitions(*merge_key, "keeper")
    )
    rank_window = Window.partitionBy(*merge_key).orderBy("keeper")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        merged.withColumns(
            {
                "place": F.row_number().over(rank_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )
        .filter(F.col("place") == 1)
        .select(*runs.columns)
    )


def _normalised_text() -> Column:
    return collapse_whitespace(text_or_empty())


def _verify_duplicate_groups(grouped: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the texts within each group, and regroup by text where hashes collided."""
    duplicate_ids = grouped.filter(F.col("group_size") > 1).select(
        "precedence.row_key.doc_id"
    )
    candidates, _ = screen(documents.select("doc_id", "text"), duplicate_ids, "doc_id")
    texts = candidates.select(row_key(), _normalised_text().alias("text"))
    by_signature = (
        texts.select("text")
        .distinct()
        .groupBy(signature(F.col("text")).alias("content"))
    )
    collisions = materialize(
        by_signature.count().filter(F.col("count") > 1), "collisions"
    )
    if collisions.isEmpty():
        return grouped

    colliding = grouped.join(collisions, "content", "left_semi")
    colliding = colliding.select("precedence", "content", "precedence.row_key")
    colliding = lookup(colliding, texts.distinct(), ["row_key"])
    regrouped = lookup(
        colliding,
        colliding.groupBy("text").agg(*duplicate_group_aggregates()),
        ["text"],
    )
    verified = grouped.join(collisions, "content", "left_anti")
    return verified.unionByName(regrouped.select(*verified.columns))
