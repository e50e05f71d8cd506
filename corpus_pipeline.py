"""From raw documents to packed training sequences, in five stages.

The pipeline filters out toxic and low-quality documents, removes exact and then near duplicates,
and packs the remainder. Each stage takes a Spark session, the current documents and the data
directory, whose labelled documents train the two classifiers. All stages except packing only
filter rows and preserve the input schema. Edge cases follow the underlying operators: null text
is treated as empty, and a repeated row is an exact duplicate.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import queries
from storepulse.llm.duplicates import deduplicate_documents
from storepulse.llm.exact_dedup import exact_duplicates
from storepulse.llm.packing import pack_sequences
from storepulse.llm.simhash import near_duplicates
from storepulse.session import build_session
from storepulse.storage.scratch import scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5."""
    return docs.filter(
        queries.toxicity_model(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.7."""
    return docs.filter(
        queries.quality_model(spark, sf_dir).score() >= queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences. Keep the smallest id."""
    return deduplicate_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each SimHash cluster."""
    return deduplicate_documents(
        docs, near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each chunk."""
    return pack_sequences(docs, queries.word_token_count())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes Parquet to ``output_dir/<stage>``, which the next stage reads as its input.
    ``output_dir`` defaults to a scratch directory.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = queries.load_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    args, spark = parser.parse_args(), build_session()
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
