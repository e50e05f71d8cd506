"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

Fingerprints are deduplicated first, so the pair search and connected components process each
fingerprint once, regardless of how many documents share it.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.functions.parameters import require_positive_int
from storepulse.llm.duplicates import (
    duplicate_group_aggregates,
    precedence,
    dedup_result_columns,
)
from storepulse.llm.hamming import FINGERPRINT_BITS, find_hamming_pairs
from storepulse.llm.letters import chunk_text
from storepulse.llm.text import WHITESPACE_PATTERN, utf8_bytes
from storepulse.operators.graphs import connected_components
from storepulse.operators.lookup import lookup
from storepulse.storage.scratch import materialize

HASH_SEED = 42

_WHITESPACE_RE = re.compile(WHITESPACE_PATTERN.encode())


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, ``keep_id`` (the lowest id in its group), ``group_size``,
    ``kept``, ``fingerprint`` (a signed integer) and the ``row_key`` required by
    ``deduplicate_documents``. Texts without words have fingerprint zero and are matched like any
    other. Identical rows count as duplicates: exactly one row per group is kept.
    """
    fingerprints = documents.select(
        precedence(), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(*duplicate_group_aggregates()),
        "distinct",
    )

    components = connected_components(
        find_hamming_pairs(distinct_df, max_distance, segments)
    )
    clustered_df = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = clustered_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    clustered_df = materialize(clustered_df, "components")
    groups = clustered_df.groupBy("component").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
    fingerprint_groups = lookup(
        clustered_df.select("fingerprint", "component"), groups, ["component"]
    )
    return lookup(fingerprints, fingerprint_groups, ["fingerprint"]).select(
        *dedup_result_columns(), "fingerprint"
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    A shingle is ``shingle_words`` consecutive words joined by spaces, with ASCII letters
    lowercased. Every occurrence of a shingle counts, and a text with fewer words is one shingle.
    """
    require_positive_int(shingle_words, "shingle_words")

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(utf8_bytes(text))


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the :func:`simhash` of a single UTF-8 encoded text."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles per chunk, carrying over trailing words so that shingles can span chunks."""
    words, is_short = [], True
    for chunk in chunk_text(text, _WHITESPACE_RE):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        is_short &= len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
    if is_short and words:
        yield [b" ".join(words)]
