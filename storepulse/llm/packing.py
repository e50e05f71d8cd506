"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Only documents longer than the maximum sequence length are split. Pieces are placed longest first,
each into the open sequence with the least remaining capacity that fits it. If none fits, a new
sequence is opened at the sufficient length with the lowest cost per token. Finally, each sequence
is resized to the cheapest length that fits its contents (Crainic et al., "Efficient lower bounds
and heuristics for the variable cost and size bin packing problem", 2011).

Pieces are hash-partitioned into pools that are packed independently. Each pool reflects the length
distribution of the corpus, and only lengths are shuffled, never texts.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.parameters import require_positive_int
from storepulse.llm.text import evaluate_once
from storepulse.operators.lookup import lookup
from storepulse.storage.scratch import materialize

_PIECE_COLUMNS = ("doc_id", "piece", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "capacity", "sequence_tokens")


def training_costs(
    capacities: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 64,
    model_width: int = 4096,
) -> dict[int, float]:
    """Estimate transformer cost per sequence length, in units of dense-layer compute per token.

    The cost is a fixed ``overhead``, plus the token count, plus a quadratic attention term.
    """
    return {
        length: overhead + length + length**2 / (12 * model_width)
        for length in capacities
    }


def pack_sequences(
    documents: DataFrame,
    token_count: Column,
    costs: Mapping[int, float] | None = None,
    pool_pieces: int = 8192,
) -> DataFrame:
    """Assign all tokens to training sequences, given each document's ``token_count``.

    ``costs`` maps each allowed sequence length to its cost; ties go to the shorter length.
    Returns one row per ``doc_id`` and zero-based ``piece``: the ``n_tokens`` tokens starting at
    ``token_start`` are placed at ``offset`` in ``sequence_id``, which uses ``sequence_tokens`` of
    its ``capacity``. A null, zero or negative count produces one empty piece. Duplicate rows are
    packed once per occurrence. Each task packs about ``pool_pieces`` pieces at a time.
    """
    costs = dict(sorted((training_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and each must be positive"
        )
    max_length = max(costs)
    lengths = documents.select(
        F.col("doc_id").cast("bigint"),
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("length"),
        F.monotonically_increasing_id().alias("serial"),
    )
    lengths = materialize(lengths, "lengths")
    piece_count = F.greatest(F.ceil(F.col("length") / max_length), F.lit(1))
    total_pieces = lengths.agg(F.sum(piece_count)).first()[0] or 1
    num_pools = ceil(total_pieces / require_positive_int(pool_pieces, "pool_pieces"))

    # Salt only duplicate ids, so pool assignment is otherwise independent of input partitioning.
    duplicate_ids = lengths.groupBy("doc_id").count().filter(F.col("count") > 1)
    salt = F.when(F.col("count").isNotNull(), F.col("serial"))
    pieces = (
        lookup(lengths, duplicate_ids, ["doc_id"])
        .withColumn("piece", F.explode(F.sequence(F.lit(0), piece_count - 1)))
        .withColumn("token_start", F.col("piece") * max_length)
        .withColumn(
            "n_tokens",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_length)),
        )
        .select(
            *_PIECE_COLUMNS,
            F.pmod(F.xxhash64("doc_id", "piece", salt), F.lit(num_pools)).alias("pool"),
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        placements = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs, pool["pool"][0].as_py() << 32
        )
        return pa.table(
            [*(pool[name] for name in _PIECE_COLUMNS), *zip(*placements)],
            [*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS],
        )

    schema = ", ".join(
        f"`{name}` bigint" for name in (*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS)
    )
    return pieces.groupBy("pool").applyInArrow(pack_pool, schema)


def pack_best_fit(
    lengths: Iterable[int], costs: Mapping[int, float], first_id: int = 0
) -> list[tuple[int, int, int, int]]:
    """Pack ``lengths`` in order, returning (sequence id, offset, capacity, load) for each."""
    open_sequences: list[tuple[int, int]] = []
    loads, placements = [], []

    def get_feasible_capacities(num_tokens: int) -> list[int]:
        return [capacity for capacity in costs if capacity >= num_tokens]

    for length in lengths:
        if (best_fit_idx := bisect_left(open_sequences, (length, 0))) < len(
            open_sequences
        ):
            remaining, seq_idx = open_sequences.pop(best_fit_idx)
        else:
            remaining = min(
                get_feasible_capacities(length),
                key=lambda capacity: costs[capacity] / capacity,
            )
            seq_idx = len(loads)
            loads.append(0)
        placements.append((seq_idx, loads[seq_idx]))
        loads[seq_idx] += length
        insort(open_sequences, (remaining - length, seq_idx))

    capacities = [min(get_feasible_capacities(load), key=costs.get) for load in loads]
    return [(first_id + i, offset, capacities[i], loads[i]) for i, offset in placements]


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int
) -> DataFrame:
    """Build one row per ``sequence_id`` with ``ids`` padded to capacity and ``piece_offsets``.

    ``encoded`` holds the token ``ids`` of each document and must be unique on ``doc_id``.
    """
    joined = lookup(placements, encoded.select("doc_id", "ids"), ["doc_id"])
    token_start, num_tokens = (
        F.col(name).cast("int") for name in ("token_start", "n_tokens")
    )
    piece = F.struct("offset", F.slice("ids", token_start + 1, num_tokens).alias("ids"))
    sequences = (
        joined.filter(num_tokens > 0)
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    )

    def pad_to_capacity(ids: Column) -> Column:
        pad_length = (F.col("capacity") - F.size(ids)).cast("int")
        return F.concat(ids, F.array_repeat(F.lit(pad_id), pad_length))

    return sequences.select(
        "sequence_id",
        evaluate_once(F.flatten("pieces.ids"), pad_to_capacity).alias("ids"),
        F.col("pieces.offset").alias("piece_offsets"),
    )
