"""Test that range sharding yields balanced shards with contiguous slots, regardless of key skew."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storepulse.llm import queries
from storepulse.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, stored
from tests.support import frame, collect_sorted_rows

SHARDS = 7
KEY_DISTRIBUTIONS = {
    "distinct": lambda n: (f"key {n * 7_919 % 3_001}", n),
    "one hot key": lambda n: ("key 5" if n % 3 else f"key {n // 12}", n),
    "a flood of one row": lambda n: ("key 5", 0) if n % 3 else (f"key {n}", n),
}


def shard_rows(spark, rows, partitions=3, **options):
    df = frame(spark, "name string, id bigint, bytes bigint", rows).repartition(
        partitions
    )
    return assign_shards(
        df, SHARDS, F.col("bytes"), F.col("name"), F.col("id"), **options
    )


def assert_contiguous_slots(shard_slots):
    counts = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (s, slot) for s in sorted(counts) for slot in range(counts[s])
    ]


@pytest.mark.parametrize("samples_per_shard", [256, 1])
@pytest.mark.parametrize("keys", KEY_DISTRIBUTIONS)
def test_shards_are_balanced_ranges(spark, keys, samples_per_shard):
    rng = Random(6)
    rows = [
        (*KEY_DISTRIBUTIONS[keys](n), rng.choice([1, 5, 40, 300])) for n in range(3_000)
    ]
    sharded_df = shard_rows(spark, rows, samples_per_shard=samples_per_shard)
    assignments = collect_sorted_rows(
        sharded_df, "shard", "slot", "name", "id", "bytes"
    )
    assert_contiguous_slots([row[:2] for row in assignments])
    assert sorted(row[2:] for row in assignments) == sorted(rows)
    assert [row[2:4] for row in assignments] == sorted(row[:2] for row in rows)

    bytes_by_shard = Counter()
    bytes_by_key = Counter()
    shards_by_key = defaultdict(set)
    for shard, _, name, _, size in assignments:
        bytes_by_shard[shard] += size
        bytes_by_key[name] += size
        shards_by_key[name].add(shard)
    mean_bytes = bytes_by_shard.total() / SHARDS
    assert all(
        abs(bytes_by_shard[shard] - mean_bytes) <= 0.02 * mean_bytes
        for shard in range(SHARDS)
    )
    assert all(
        len(shards_by_key[name]) == 1
        for name, size in bytes_by_key.items()
        if size <= 0.02 * mean_bytes
    )


def test_result_is_independent_of_input_order_and_partitioning(spark):
    rows = [(*KEY_DISTRIBUTIONS["one hot key"](n), n % 50) for n in range(1_000)]
    assert collect_sorted_rows(shard_rows(spark, rows, 1)) == collect_sorted_rows(
        shard_rows(spark, rows[::-1], 5)
    )


def test_preserves_rows_and_columns_for_edge_cases(odd_documents):
    sharded_df = assign_shards(
        odd_documents, 50, F.length("text"), F.col("source"), F.col("doc_id")
    )
    assert sharded_df.columns == [*odd_documents.columns, "slot"]
    assert Counter(row[:4] for row in sharded_df.collect()) == Counter(EDGE_CASE_ROWS)
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))


def test_shards_are_written_in_order(spark, tmp_path):
    sharded_df = shard_rows(spark, [(f"{n:03}", n, 10) for n in range(140)])
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=8)
    files = sorted(tmp_path.glob("shards/shard=*/part=*/*.parquet"))
    assert len(files) == SHARDS * 3
    assert [n for path in files for n in pq.read_table(path)["id"].to_pylist()] == [
        *range(140)
    ]


def test_document_shards_query_is_complete_and_balanced(spark, large_dir):
    texts = {
        n: text.encode() for n, text in stored(large_dir, "documents", "text").items()
    }
    rows = queries.document_shards(spark, large_dir).collect()
    sizes = Counter()
    assert {r[:3] for r in rows} == {
        (n, len(t) + 8, crc32(t)) for n, t in texts.items()
    }
    assert len(rows) == len(texts)
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == [*range(24)] and max(sizes.values()) < 1.15 * min(
        sizes.values()
    )
