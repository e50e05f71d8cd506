"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents``, their ``labels`` (``quality`` and ``toxic``), and web
``pages``. Some queries have reference DuckDB SQL that defines their expected result.
"""

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.bpe import BytePairTokenizer
from storepulse.llm.exact_dedup import exact_duplicates
from storepulse.llm.language import fit_language_model
from storepulse.llm.packing import pack_sequences
from storepulse.llm.quality_classifier import QualityModel, fit_quality_model
from storepulse.llm.quality_rules import apply_quality_rules
from storepulse.llm.sharding import assign_shards
from storepulse.llm.simhash import near_duplicates
from storepulse.llm.text import utf8_bytes, text_or_empty, words
from storepulse.llm.toxicity import ToxicityModel, fit_toxicity_model
from storepulse.llm.warc_reader import read_archives, resolve_revisits
from storepulse.llm.warc_writer import PAGE_ID_HEADER, write_archives
from storepulse.sources.feeds import table_path
from storepulse.storage.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 24
SIZE_FIELD_BYTES = 8
TOKENIZER_FILE = "byte_bpe_50k.json"

# The fold held out from each model's training data, as (number of folds, fold index).
TOXICITY_FOLD = 5, 0
QUALITY_FOLD = 4, 2
LANGUAGE_FOLD = 4, 2


def load_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out(n_folds: int, fold_index: int) -> Column:
    """Return whether the document is in the held-out fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the ``toxic`` labels, excluding the held-out fold."""
    labels = _training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return fit_toxicity_model(load_table(spark, data_dir), labels)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the ``quality`` labels, excluding the held-out fold."""
    labels = _training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    return fit_quality_model(load_table(spark, data_dir), labels)


def word_token_count() -> Column:
    """Count a document's tokens as one per word plus an end-of-document token."""
    return F.size(words(text_or_empty())) + 1


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out(*holdout))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predictions(
    documents: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scores = documents.select(
        "doc_id", is_held_out(*holdout).alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record metadata."""
    archive_dir = scratch_folder(spark, "warc")
    write_archives(load_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    records = read_archives(spark, archive_dir).select(
        headers[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
    )
    return resolve_revisits(records).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    score = toxicity_model(spark, data_dir).score()
    return _predictions(
        load_table(spark, data_dir), score, TOXICITY_THRESHOLD, TOXICITY_FOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and all detected languages with their proportions."""
    documents = load_table(spark, data_dir)
    held_out = is_held_out(*LANGUAGE_FOLD)
    prediction_col = fit_language_model(documents.filter(~held_out)).identify()
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction_col.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents by word count into sequences of 512 to 8,192 tokens and return the layout."""
    return pack_sequences(load_table(spark, data_dir), word_token_count())


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of its token ids and decoded text."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = BytePairTokenizer.load(f"{resolved_dir}/{TOKENIZER_FILE}")

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def checksums_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = tokenizer.text_decoder()

        def compute_checksums(ids: pa.Array) -> dict:
            return {
                "n_tokens": len(ids),
                "ids_sha256": sha256(ids.to_numpy().astype("<u4")).hexdigest(),
                "decoded_sha256": sha256(decode(ids).encode()).hexdigest(),
            }

        for batch in batches:
            yield pa.array([compute_checksums(ids.values) for ids in batch])

    # Chained UDFs run in the same Python worker, so the token ids are never sent to the JVM.
    checksums = checksums_udf(tokenizer.encode()).alias("checksums")
    return (
        load_table(spark, data_dir)
        .select("doc_id", checksums)
        .select("doc_id", "checksums.*")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, ordered by text hash.

    Hash order mixes the sources well and keeps identical texts adjacent.
    """
    metadata = load_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(utf8_bytes()).cast("bigint") + SIZE_FIELD_BYTES).alias("size"),
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.hex(F.xxhash64(utf8_bytes())).alias("text_hash"),
    )
    assignments = assign_shards(
        metadata, NUM_SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id with the same text after whitespace normalisation."""
    return exact_duplicates(load_table(spark, data_dir)).drop("row_key")


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    score = quality_model(spark, data_dir).score()
    return _predictions(
        load_table(spark, data_dir), score, QUALITY_THRESHOLD, QUALITY_FOLD
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and rule results for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join(F.sort_array("failed_rules"), ",").alias("failed_rules")
    results = apply_quality_rules(load_table(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (SELECT doc_id, lang, source, coalesce(text, '') AS text FROM documents),
parts AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY ALL),
measured AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (doc_id)),
signals AS (
    SELECT *, CASE WHEN value > 0 THEN pow(1.02, ceil(ln(value) / ln(1.02))) ELSE 0 END AS bucket,
        count(*) OVER (PARTITION BY lang, source, rule) >= 50 AS stands_alone
    FROM (
        SELECT doc_id, lang, source,
            unnest(['word_length', 'symbols', 'capitals', 'duplicate_lines', 'repeated_words'])
                AS rule,
            unnest([word_chars / n_words, n_symbols / n_words, n_capitals / word_chars,
                n_dup_lines / n_lines, n_repeat_words / n_words]) AS value,
            unnest([0.6, 0.03, 0.1, 0.1, 0.1]::DOUBLE[]) AS least_spread
        FROM measured WHERE n_words > 0)),
quartiles AS (
    SELECT *, if(stands_alone,
            quantile_disc(bucket, [0.25, 0.75]) OVER (PARTITION BY lang, source, rule),
            quantile_disc(bucket, [0.25, 0.75]) OVER (PARTITION BY lang, rule)) AS q
    FROM signals),
failures AS (
    SELECT doc_id, string_agg(rule, ',' ORDER BY rule) AS failed_rules
    FROM (SELECT *, 3 * greatest(q[2] - q[1], least_spread) AS distance FROM quartiles)
    WHERE value > q[2] + distance OR rule = 'word_length' AND value < q[1] - distance
    GROUP BY ALL)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND failed_rules IS NULL AS kept, coalesce(failed_rules, '') AS failed_rules
FROM measured LEFT JOIN failures USING (doc_id)
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component.

    Two documents share an edge if their fingerprints are within Hamming distance 2.
    """
    return near_duplicates(load_table(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keep_id").alias("component_id"),
    )
