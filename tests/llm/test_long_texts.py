"""Test that chunked processing of long texts is lossless and keeps memory usage low."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import letters
from storepulse.llm.letters import chunk_text, batch_texts
from storepulse.llm.simhash import compute_fingerprint
from storepulse.llm.toxicity import hashed_terms
from tests.llm.corpus import generate_text

TEXT_STRATEGY = st.text("aBé中 \n.7", max_size=60)
BLOCK_SIZE_STRATEGY = st.integers(1, 20)


def run_with_block_size(block_size, func):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(letters, "BLOCK_BYTES", block_size)
        return func()


@settings(deadline=None)
@given(TEXT_STRATEGY, BLOCK_SIZE_STRATEGY)
def test_chunks_concatenate_to_original_text(text, block_size):
    first, *rest = run_with_block_size(
        block_size, lambda: list(chunk_text(text, re.compile(" ")))
    )
    assert first + "".join(rest) == text
    assert all(
        chunk.startswith(" ") and " " not in chunk[block_size:] for chunk in rest
    )


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=8), BLOCK_SIZE_STRATEGY)
def test_oversized_text_is_batched_alone(texts, block_size):
    batches = run_with_block_size(
        block_size, lambda: list(batch_texts(pa.array(texts, pa.string())))
    )
    assert [text for batch in batches for text in batch] == texts
    assert all(
        len(batch) == 1 for batch in batches for text in batch if len(text) > block_size
    )


@settings(deadline=None, max_examples=500)
@given(TEXT_STRATEGY, BLOCK_SIZE_STRATEGY, st.integers(1, 5))
def test_shingles_span_chunk_boundaries(text, block_size, shingle_words):
    chunked_fingerprint = run_with_block_size(
        block_size, lambda: compute_fingerprint(text.encode(), shingle_words)
    )
    assert chunked_fingerprint == compute_fingerprint(text.encode(), shingle_words)


@settings(deadline=None)
@given(TEXT_STRATEGY, BLOCK_SIZE_STRATEGY)
def test_chunking_does_not_split_terms(text, block_size):
    assert np.array_equal(
        run_with_block_size(block_size, lambda: hashed_terms([text])),
        hashed_terms([text]),
    )


@pytest.mark.parametrize(
    "read",
    [
        lambda text: hashed_terms([text]),
        lambda text: compute_fingerprint(text.encode(), 3),
    ],
    ids=["terms", "fingerprint"],
)
def test_peak_memory_stays_near_text_size(read):
    text = f"{generate_text(0, 10_000)} " * 100
    tracemalloc.start()
    try:
        read(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * len(text)
