"""Convert texts to code point arrays for vectorized word hashing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays scale with this size (or the longest word) and mostly fit in the CPU cache.
BLOCK_BYTES = 1 << 17
# Spaces of padding between adjacent texts, so n-grams up to length GAP + 1 never span two texts.
GAP = 4

_NON_LETTER_PATTERN = re.compile(r"[\W\d_]")


@dataclass(frozen=True)
class Letters:
    """Concatenated lowercase texts with word offsets. A word is a run of Unicode letters."""

    codes: np.ndarray  # code point of each character, or 0 for non-letters
    starts: np.ndarray  # start offset of each word
    ends: np.ndarray  # end offset of each word (exclusive)
    word_counts: np.ndarray  # number of words in each text

    @classmethod
    def of(cls, texts: list[str]) -> "Letters":
        padded = [" " * GAP + text.lower() for text in texts]
        codes = np.frombuffer(
            ("".join(padded) + " " * GAP).encode("utf-32-le"), np.uint32
        )
        is_letter = np.strings.isalpha(codes.view("U1"))
        boundaries = np.flatnonzero(np.diff(is_letter)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        cumulative_word_counts = np.searchsorted(
            starts, np.cumsum([len(text) for text in padded])
        )
        return cls(
            codes * is_letter, starts, ends, np.diff(cumulative_word_counts, prepend=0)
        )


def batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield ``texts`` (no nulls allowed) in order, in blocks of several short texts or one long."""
    sizes = pc.binary_length(texts).to_numpy() + GAP
    is_full = np.diff(np.cumsum(sizes) // BLOCK_BYTES) > 0
    is_oversized = sizes[:-1] > BLOCK_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(is_full | is_oversized) + 1, len(texts)]
    ):
        yield texts[start:end].to_pylist()


def extract_letters(block: list[str]) -> Iterator[Letters]:
    """Yield one ``Letters`` for the block, or one per chunk if it holds a single long text."""
    if len(block) == 1:
        yield from (
            Letters.of([chunk]) for chunk in chunk_text(block[0], _NON_LETTER_PATTERN)
        )
    else:
        yield Letters.of(block)


def chunk_text(text: str | bytes, boundary: re.Pattern) -> Iterator[str | bytes]:
    """Split text into chunks, each ending before the first ``boundary`` past ``BLOCK_BYTES``."""
    start = 0
    while match := boundary.search(text, start + BLOCK_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and per-list ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
