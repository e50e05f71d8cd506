"""Bounded samples for model training. Sampling is hash-based, so every run gets the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.parameters import require_positive_int
from storepulse.storage.scratch import materialize


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, row_count: int, limit: int, *key_cols: str
) -> DataFrame:
    """Sample up to ``limit`` of the ``row_count`` rows in ``df``, identified by ``key_cols``."""
    sample_key = deterministic_uniform(*key_cols)
    # Pre-filter so that each task does not emit its own top ``limit`` rows.
    return (
        df.filter(sample_key * row_count < 2 * limit + 100)
        .orderBy(sample_key)
        .limit(limit)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Return a stratified sample of up to ``per_label`` documents per label.

    ``labels`` needs ``doc_id`` and ``label`` columns; labels other than 0 and 1 are ignored. Rows
    are deduplicated by id, keeping the maximum label and the maximum text. The result is
    materialized as ``(doc_id, label, weight, text)``, where ``weight`` is the number of labelled
    documents that each sampled row represents.
    """
    require_positive_int(per_label, "per_label")
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Deduplicate after the join to avoid shuffling every document id when there are few labels.
    valid_labels = materialize(
        valid_labels.join(documents.select("doc_id"), "doc_id").distinct(), "labels"
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_ids(label: int) -> DataFrame:
        row_count = label_counts.get(label, 0)
        ids = bounded_sample(
            valid_labels.filter(F.col("label") == label), row_count, per_label, "doc_id"
        )
        return ids.withColumn("weight", F.lit(max(row_count / per_label, 1.0)))

    texts = documents.select("doc_id", "text").join(
        F.broadcast(sample_ids(0).union(sample_ids(1))), "doc_id"
    )
    deduplicated_df = texts.groupBy("doc_id", "label", "weight").agg(
        F.max("text").alias("text")
    )
    return materialize(deduplicated_df, "sample")
