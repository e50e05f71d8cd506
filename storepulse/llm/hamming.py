"""Find pairs of 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Fingerprints are split into segments, each indexed separately. Two fingerprints within the distance
threshold must be within a smaller radius in at least one segment. Each fingerprint therefore
probes a small Hamming ball around each of its segments, and candidates are verified on the full
distance (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Skewed buckets are re-indexed on the bits not yet in their key instead of being searched directly.
This bounds the number of candidates per probe without missing any pair.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import evaluate_once
from storepulse.operators.bitmaps import single_bit
from storepulse.storage.scratch import materialize

FINGERPRINT_BITS = 64
_BUCKET_KEYS = ["mask", "key"]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_rows: int = 512,
) -> DataFrame:
    """Return all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    More ``segments`` mean fewer probes but larger buckets; a segment's key space should roughly
    match the number of fingerprints. ``bucket_rows`` is the size above which a bucket is skewed.
    """
    if not (0 <= max_distance < FINGERPRINT_BITS and 1 <= segments <= FINGERPRINT_BITS):
        raise ValueError(
            f"the distance must lie in [0, {FINGERPRINT_BITS}) and the segments in [1, {FINGERPRINT_BITS}]"
        )
    lookups = segment_lookups(max_distance, segments)
    masks = F.array(*map(_signed_long_literal, sorted({mask for mask, _ in lookups})))
    fingerprint = F.col("fingerprint")
    probe_structs = [
        F.struct(
            _signed_long_literal(mask).alias("mask"),
            fingerprint.bitwiseXOR(_signed_long_literal(flip)).alias("value"),
        )
        for mask, flip in lookups
    ]
    index = fingerprints.select(
        fingerprint.alias("value"), F.explode(masks).alias("mask")
    )
    # Pairs are symmetric, so only the fingerprint with the greater segment key needs to probe.
    probes = fingerprints.select(fingerprint, F.inline(F.array(*probe_structs))).filter(
        _key("value") <= _key(fingerprint)
    )

    # A bucket needs max_distance + 1 unmasked bits to be split; this lower bound guarantees them.
    skew_threshold = max(bucket_rows, 2**max_distance)
    pair_dfs = []
    while True:
        index, probes = (df.withColumn("key", _key("value")) for df in (index, probes))
        skewed_buckets = (
            index.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > skew_threshold)
        )
        skewed_buckets = skewed_buckets.select(
            *_BUCKET_KEYS, _refine_masks(max_distance + 1).alias("finer")
        )
        skewed_buckets = materialize(skewed_buckets, "crowded")
        pair_dfs.append(
            _verify_candidates(
                probes,
                index.join(skewed_buckets, _BUCKET_KEYS, "left_anti"),
                max_distance,
            )
        )
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        index, probes = (
            _split_skewed_buckets(df, skewed_buckets) for df in (index, probes)
        )


def segment_lookups(max_distance: int, segments: int) -> list[tuple[int, int]]:
    """Return the segment mask and bit-flip mask of each probe.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``. By the pigeonhole
    principle, a fingerprint outside every segment's Hamming ball exceeds ``max_distance``.
    """
    lookups = []
    for segment in range(segments):
        bits = range(
            FINGERPRINT_BITS * segment // segments,
            FINGERPRINT_BITS * (segment + 1) // segments,
        )
        radius = (max_distance - segment) // segments
        flips = (
            flip for size in range(radius + 1) for flip in combinations(bits, size)
        )
        lookups.extend((_bitmask(bits), _bitmask(flip)) for flip in flips)
    return lookups


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    fingerprint = F.col("fingerprint")
    candidate = F.col("value")
    is_greater = (_key(fingerprint) > F.col("key")) | (fingerprint > candidate)
    return (
        probes.drop("value")
        .join(index, _BUCKET_KEYS)
        .filter(
            is_greater
            & (F.bit_count(fingerprint.bitwiseXOR(candidate)) <= max_distance)
        )
        .select(
            F.least(fingerprint, candidate).alias("a"),
            F.greatest(fingerprint, candidate).alias("b"),
        )
    )


def _refine_masks(num_parts: int) -> Column:
    """Split the unmasked bits into ``num_parts`` subsets and return ``mask`` extended by each.

    A pair that differs in fewer than ``num_parts`` bits matches exactly on at least one subset.
    """
    mask = F.col("mask")

    def extend_mask(bits: Column, part: int) -> Column:
        part_bits = F.filter(bits, lambda _, i: i % num_parts == part)
        return F.aggregate(
            part_bits, mask, lambda acc, bit: acc.bitwiseOR(single_bit(bit))
        )

    unmasked_bits = F.filter(
        F.lit(list(range(FINGERPRINT_BITS))), lambda bit: F.bit_get(mask, bit) == 0
    )
    return evaluate_once(
        unmasked_bits,
        lambda bits: F.array(*(extend_mask(bits, part) for part in range(num_parts))),
    )


def _split_skewed_buckets(df: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    exploded = df.join(skewed_buckets, _BUCKET_KEYS).withColumn(
        "mask", F.explode("finer")
    )
    # Deduplicate: different masks can refine to the same mask, which would keep its buckets skewed.
    return materialize(exploded.drop("key", "finer").distinct(), "subdivided")


def _key(value: Column | str) -> Column:
    return F.col("mask").bitwiseAND(F.col(value) if isinstance(value, str) else value)


def _bitmask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _signed_long_literal(unsigned: int) -> Column:
    return F.lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("bigint")
