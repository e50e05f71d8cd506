"""Byte-level BPE encoding and decoding, using the vocabulary from a ``tokenizer.json`` file.

Text is first split into pre-tokens (roughly words). The bytes of each pre-token form a doubly
linked list, and a min-heap holds the mergeable adjacent pairs, ordered by merge rank. Entries
invalidated by a merge are deleted lazily: they are skipped when popped. Encoding a pre-token of
n bytes therefore takes O(n log n), even if it is an entire document with no whitespace.
"""

import json
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.letters import to_list_array, chunk_text
from storepulse.llm.text import text_or_empty

# Standard byte-level pre-tokenization: letters, contractions, digits, other symbols, whitespace.
PRETOKENIZE_PATTERN = (
    r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)
# Maximum number of short pre-tokens whose ids are cached per worker process (about 150 MB).
MEMO_PIECES = 1_000_000
MAX_CACHED_PRETOKEN_LENGTH = 40

# Safe chunk boundary: a pre-token never continues from non-whitespace into whitespace.
_WORD_END_PATTERN = regex.compile(r"(?<=\S)\s")


@dataclass(frozen=True)
class BytePairTokenizer:
    tokens: list[bytes]  # token bytes, indexed by token id
    byte_ids: list[int]  # token ids, indexed by byte value
    rules: list[
        tuple[int, int, int]
    ]  # (left id, right id, merged id), indexed by merge rank
    special_ids: dict[str, int]  # special tokens, always encoded as a single id

    @classmethod
    def load(cls, path: str) -> "BytePairTokenizer":
        """Load a byte-level BPE tokenizer from a local file, ignoring truncation and padding."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_token = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            tokens=[
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            byte_ids=[vocab[char] for char in alphabet],
            rules=[
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
            special_ids=special_ids,
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids, adding no special tokens. Null or empty text gives ``[]``."""
        # Broadcast values persist in the worker process, so the cache is reused across tasks.
        cache = SparkSession.active().sparkContext.broadcast({})

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.text_encoder(cache.value)
            for texts in batches:
                encoded = [encode(text.as_py()) for text in texts]
                ids = np.frombuffer(b"".join(encoded), np.int32)
                yield to_list_array(
                    ids, [len(packed) // ids.itemsize for packed in encoded]
                )

        return encode_udf(text_or_empty(text))

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to text, skipping null or unknown ids. Invalid UTF-8 becomes U+FFFD."""

        @F.arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = self.text_decoder()
            for batch in batches:
                yield pa.array([decode(ids.values) for ids in batch], pa.string())

        return decode_udf(F.coalesce(ids, F.array().cast("array<int>")))

    def text_encoder(self, cache: dict[str, bytes]) -> Callable[[str], bytes]:
        """Return a function that encodes text as packed 32-bit token ids."""
        ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.rules)
        }
        pretokenize = regex.compile(PRETOKENIZE_PATTERN).findall
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

        def encode_pretoken(pretoken: str) -> bytes:
            symbols = [self.byte_ids[byte] for byte in pretoken.encode()]
            packed = array("i", merge_symbols(symbols, ranks, self.rules)).tobytes()
            if len(pretoken) <= MAX_CACHED_PRETOKEN_LENGTH:
                if len(cache) >= MEMO_PIECES:
                    cache.clear()
                cache[pretoken] = packed
            return packed

        def encode_chunk(chunk: str) -> bytes:
            pretokens = pretokenize(chunk, concurrent=False)
            return b"".join(
                [
                    cache.get(pretoken) or encode_pretoken(pretoken)
                    for pretoken in pretokens
                ]
            )

        def encode(text: str) -> bytes:
            parts = []
            for i, part in enumerate(special_pattern.split(text)):
                if i % 2:
                    parts.append(array("i", [self.special_ids[part]]))
                else:
                    parts += map(encode_chunk, chunk_text(part, _WORD_END_PATTERN))
            return b"".join(parts)

        return encode

    def text_decoder(self) -> Callable[[pa.Array], str]:
        """Return a function that decodes ids by concatenating their vocabulary entries."""
        tokens = pa.array([b"", *self.tokens, b""], pa.binary())

        def decode(ids: pa.Array) -> str:
            indices = np.clip(ids.fill_null(-1).to_numpy(), -1, len(self.tokens)) + 1
            joined = pc.binary_join(
                to_list_array(tokens.take(indices), [len(ids)]), b""
            )
            return joined[0].as_py().decode(errors="replace")

        return decode


def merge_symbols(
    symbols: list[int],
    ranks: dict[tuple[int, int], int],
    rules: list[tuple[int, int, int]],
) -> list[int]:
    """Apply BPE merges to adjacent ``symbols``, lowest rank first, breaking ties left to right."""
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, i) for i, rank in pair_ranks if rank is not None]
    heapify(heap)
    # None marks a symbol removed by a merge. The trailing None is the sentinel for both ends.
    symbols = [*symbols, None]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols)))

    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        left_id, right_id, merged_id = rules[rank]
        if symbols[left] != left_id or symbols[right] != right_id:
            continue
        symbols[left], symbols[right] = merged_id, None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], merged_id))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged_id, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol is not None]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
