"""Read WARC archives with multiple tasks per file by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. It
therefore emits every possible record as a candidate, along with the offset where the next record
would start. The real records are exactly those reachable along this chain from offset 0.

Reachability is computed by pointer jumping. Each task first applies path compression within its
own block, so that pointers lead directly out of it. Self-joins then double the pointer distance on
each iteration, which takes a logarithmic number of iterations over about one row per block.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storepulse.functions.parameters import require_positive_int
from storepulse.llm.warc_format import HEADER_TERMINATOR, open_block
from storepulse.operators.lookup import lookup
from storepulse.storage.scratch import materialize

TASK_BYTES = 64 << 20

_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "jump": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, input_dir: str, block_bytes: int = 1 << 20, strict: bool = True
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in ``input_dir``, if any.

    Each row has the file ``path``, the record ``offset``, ``headers`` keyed by lowercase name, and
    the content block split into ``http_headers`` (null for non-HTTP records) and ``payload``.
    Compressed files must have one gzip member per record. A corrupt record fails the job if
    ``strict`` is set; otherwise the rest of that file is skipped.
    """
    require_positive_int(block_bytes, "block_bytes")
    listing = spark.read.load(
        input_dir, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    files = materialize(
        listing.where(F.col("length") > 0).select("path", "length"), "archives"
    )
    total_size, max_size = (
        size or 1 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    num_partitions = max(
        ceil(total_size / TASK_BYTES), spark.sparkContext.defaultParallelism
    )

    def to_block_ranges(offsets: DataFrame) -> DataFrame:
        start = F.col("offset")
        end = F.least(start - start % block_bytes + block_bytes, "length")
        blocks = offsets.where(start < F.col("length")).select(
            "path", start, end.alias("end")
        )
        return blocks.repartition(num_partitions)

    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    blocks = to_block_ranges(
        files.repartition(num_partitions).withColumn("offset", F.explode(starts))
    )
    candidates = materialize(find_candidates(blocks), "candidates")
    reachable = find_reachable_offsets(
        files, candidates, longest_chain=ceil(max_size / block_bytes)
    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in _rows(batches):
            yield pa.RecordBatch.from_pylist(
                list(_read_records_from(path, start, end, strict)), _RECORD_SCHEMA
            )

    verified_blocks = to_block_ranges(reachable.join(files, "path"))
    return verified_blocks.mapInArrow(read_records, from_arrow_schema(_RECORD_SCHEMA))


def find_candidates(blocks: DataFrame) -> DataFrame:
    """Find candidate records and their ``successor`` offsets in each ``(path, offset, end)`` block.

    ``jump`` is the offset at which the successor chain leaves the block or terminates.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in _rows(batches):
            with open_block(path, start, end) as block:
                successors = dict(block.candidates())
            jumps = {}
            for offset, successor in reversed(successors.items()):
                jumps[offset] = jumps.get(successor, successor)
            columns = (
                [path] * len(jumps),
                jumps,
                map(successors.get, jumps),
                jumps.values(),
            )
            yield pa.record_batch(list(map(list, columns)), _CANDIDATE_SCHEMA)

    return blocks.mapInArrow(scan_blocks, from_arrow_schema(_CANDIDATE_SCHEMA))


def find_reachable_offsets(
    files: DataFrame, pointers: DataFrame, longest_chain: int
) -> DataFrame:
    """Return offset 0 of each file and every ``(path, offset)`` reachable from it via ``jump``.

    After iteration k, ``jump`` spans 2^k hops and all nodes fewer hops away are marked as reached.
    """
    keys = ["path", "offset"]
    targets = (
        pointers.select("path", "jump")
        .union(files.select("path", F.lit(0)))
        .toDF(*keys)
    )
    nodes = targets.distinct().join(pointers.select(*keys, "jump"), keys, "left")
    nodes = materialize(nodes.withColumn("reached", F.col("offset") == 0), "pointers")
    for _ in range(longest_chain.bit_length()):
        next_hops = nodes.select(*keys, "jump").toDF("path", "jump", "further")
        reached = (
            nodes.where("reached")
            .select("path", "jump", "reached")
            .toDF(*keys, "landed")
        )
        doubled = (
            nodes.join(next_hops, ["path", "jump"], "left")
            .join(reached, keys, "left")
            .select(*keys, "further", F.coalesce("landed", "reached"))
        )
        nodes = materialize(doubled.toDF(*keys, "jump", "reached"), "pointers")
    return nodes.where("reached").select(*keys)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct holding the row whose ``record_id`` matches ``refers_to``.

    It is null for non-revisit records and when the referenced row is missing. Prune unneeded
    columns first, since all columns are materialized and joined.
    """
    records = materialize(records.drop("original"), "records")
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select("record_id", F.struct("*")).toDF(
        "refers_to", "original"
    )
    return lookup(records, originals, ["refers_to"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _read_records_from(
    path: str, offset: int, end: int, strict: bool
) -> Iterator[dict]:
    """Yield records that start in ``[offset, end)``. ``offset`` must be a verified boundary."""
    with open_block(path, offset, end) as block:
        while offset < end and (record := block.record(offset)):
            headers, payload, next_offset = record
            http_headers = None
            if headers.get("content-type", "").startswith("application/http"):
                http_headers, _, payload = payload.partition(HEADER_TERMINATOR)
            yield dict(
                zip(
                    _RECORD_SCHEMA.names, (path, offset, headers, http_headers, payload)
                )
            )
            offset = next_offset
    if strict and offset < end:
        raise ValueError(f"{path} has no whole record at byte {offset}")
