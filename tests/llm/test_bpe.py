"""Test BPE encoding and decoding against the tokenizers library."""

import os
import tracemalloc
from array import array
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storepulse.llm import bpe, letters, queries
from storepulse.llm.bpe import BytePairTokenizer, merge_symbols
from tests.llm.corpus import generate_text, stored

PATH = f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
TOKENIZER = BytePairTokenizer.load(PATH)
LIBRARY = Tokenizer.from_file(PATH)
ENCODE = TOKENIZER.text_encoder({})
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    "'s",
    "'LL",
    "'ll",
    " ",
    "  ",
    "\n",
    "\r\n",
    "aaa",
    "12",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(exclude_categories=["Cs", "Cn"])
)


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(TEXT_STRATEGY)
def test_encoding_matches_reference_tokenizer(fragments):
    assert list(array("i", ENCODE("".join(fragments)))) == ids_of("".join(fragments))


@settings(max_examples=500, deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(1, 10))
def test_token_ids_are_independent_of_block_size(fragments, block_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(letters, "BLOCK_BYTES", block_size)
        assert list(array("i", ENCODE("".join(fragments)))) == ids_of(
            "".join(fragments)
        )


def test_peak_memory_is_proportional_to_output_size():
    text = f"{generate_text(0, 10_000)} " * 100
    tracemalloc.start()
    try:
        packed_ids = ENCODE(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * len(packed_ids)


def test_edge_case_documents_round_trip(odd_documents):
    encoded = odd_documents.withColumn("ids", TOKENIZER.encode())
    for text, ids, decoded in encoded.select(
        "text", "ids", TOKENIZER.decode()
    ).collect():
        assert (ids, decoded) == (ids_of(text), text or "")


def test_decoding_edge_case_ids_matches_reference_tokenizer(spark):
    id_lists = [[], [50256, 0], [99_999, 31373], ids_of("😀")[:1], ids_of("中文")[::-1]]
    df = spark.createDataFrame(
        [(ids,) for ids in (*id_lists, None, [None, -5])], "ids array<int>"
    )
    decoded = [text for (text,) in df.select(TOKENIZER.decode()).collect()]
    assert decoded == [
        *(LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]


def test_merge_skips_stale_queue_entries():
    rules = [(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    assert merge_symbols([1, 2, 3], ranks, rules) == [123]
    assert merge_symbols([1, 1, 1], ranks, rules) == [11, 1]


def test_encoder_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_PIECES", 10)
    cache, text = {}, generate_text(7, 500)
    assert list(array("i", TOKENIZER.text_encoder(cache)(text))) == ids_of(text)
    assert 0 < len(cache) <= 10


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_digests_match_reference_tokenizer(spark, medium_dir):
    texts = stored(medium_dir, "documents", "text")
    actual = {
        row.doc_id: row[1:]
        for row in queries.token_digests(spark, medium_dir).collect()
    }
    assert actual == {
        doc_id: (
            len(ids),
            sha256(array("I", ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), map(ids_of, texts.values()))
    }
