"""Test sequence packing against a naive best-fit reference and verify that tokens round-trip."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.llm import queries
from storepulse.llm.packing import assemble_sequences, pack_best_fit, pack_sequences
from tests.llm.corpus import EDGE_CASE_ROWS, stored
from tests.support import frame, collect_sorted_rows

# Sequence length 16 has the lowest cost per token.
COSTS = {8: 12.0, 16: 17.0, 32: 40.0}


def compute_expected_packing(lengths):
    bins = []
    for length in lengths:
        if candidate_bins := [b for b in bins if b["size"] - b["load"] >= length]:
            min(candidate_bins, key=lambda b: b["size"] - b["load"])["load"] += length
        else:
            bins.append({"size": 16 if length <= 16 else 32, "load": length})
    return [(min(size for size in COSTS if size >= b["load"]), b["load"]) for b in bins]


def tokens_per_document(placements_df, capacities):
    """Count tokens per document, asserting contiguous pieces and minimal sequence capacities."""
    sequence_tokens = Counter()
    document_tokens = Counter()
    rows = placements_df.collect()
    for row in sorted(rows, key=lambda row: (row.offset, row.n_tokens)):
        assert row.offset == sequence_tokens[row.sequence_id]
        sequence_tokens[row.sequence_id] += row.n_tokens
        document_tokens[row.doc_id] += row.n_tokens
    for row in rows:
        assert row.sequence_tokens == sequence_tokens[row.sequence_id]
        assert row.capacity == min(
            size for size in capacities if size >= row.sequence_tokens
        )
    return document_tokens


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32)))
def test_best_fit_matches_reference(lengths):
    lengths.sort(reverse=True)
    bins = {
        bin_id: (capacity, load)
        for bin_id, _, capacity, load in pack_best_fit(lengths, COSTS)
    }
    assert list(bins.values()) == compute_expected_packing(lengths)


def test_round_trip_preserves_tokens(spark):
    rng = Random(7)
    tokens = {
        n: [rng.randrange(1, 99) for _ in range(rng.randrange(80))] for n in range(200)
    }
    encoded_df = spark.createDataFrame(tokens.items(), "doc_id bigint, ids array<int>")
    placements_df = pack_sequences(encoded_df, F.size("ids"), COSTS, pool_pieces=50)
    tokens_per_document(placements_df, COSTS)
    sequences = {
        r.sequence_id: r.ids
        for r in assemble_sequences(placements_df, encoded_df, 0).collect()
    }

    restored = defaultdict(list)
    for row in sorted(placements_df.collect()):
        assert len(sequences[row.sequence_id]) == row.capacity
        assert row.piece == 0 or len(tokens[row.doc_id]) > 32
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][: row.n_tokens]
    assert restored == tokens
    repacked_df = pack_sequences(
        encoded_df.repartition(3), F.size("ids"), COSTS, pool_pieces=50
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(placements_df)


def test_preserves_token_counts_for_edge_cases(odd_documents):
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(text or "")
    placements_df = pack_sequences(odd_documents, F.length("text"), {100: 1, 1_000: 5})
    assert dict(tokens_per_document(placements_df, [100, 1_000])) == dict(expected)


def test_hot_key_is_distributed_across_pools(spark):
    skewed_df = frame(spark, "doc_id bigint, tokens int", [(1, 5)] * 1_000)
    placements_df = pack_sequences(skewed_df, F.col("tokens"), COSTS, pool_pieces=100)
    pool_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in collect_sorted_rows(placements_df, "sequence_id")
    )
    assert pool_sizes.total() == 1_000 and max(pool_sizes.values()) < 150


def test_rejects_non_positive_sequence_length(odd_documents):
    with pytest.raises(ValueError, match="must be positive"):
        pack_sequences(odd_documents, F.lit(1), {0: 1.0})


def test_packed_sequences_query_has_low_padding_overhead(spark, medium_dir):
    placements_df = queries.packed_sequences(spark, medium_dir)
    texts = stored(medium_dir, "documents", "text")
    token_counts = tokens_per_document(placements_df, [512, 1024, 2048, 4096, 8192])
    assert token_counts == {
        doc_id: len(text.encode().split()) + 1 for doc_id, text in texts.items()
    }
    capacities = dict(collect_sorted_rows(placements_df, "sequence_id", "capacity"))
    assert token_counts.total() > 0.99 * sum(capacities.values())
    assert len(set(capacities.values())) >= 3
