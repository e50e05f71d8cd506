"""PageRank power iteration over edges packed into arrays.

Each node has a ``position`` in a ``block``. A block's outgoing edges are stored in one partition
(``part``), or in several if there are many, and each partition is processed by one task. A *tile*
holds the edges from one partition to one target block. A *flow* holds score contributions to some
of the nodes in one block. Each step therefore shuffles one row per tile, regardless of edge count.

Scores are scaled so that each node receives ``1 - damping`` from teleportation, plus its inflows.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ADDRESS_SCHEMA = "block int, parts array<int>, positions binary"
_TILE_SCHEMA = f"{_ADDRESS_SCHEMA}, part int, span int, sources binary, targets binary, shares binary"
_FLOW_SCHEMA = f"{_ADDRESS_SCHEMA}, amounts binary"
_STATE_SCHEMA = f"{_FLOW_SCHEMA}, dead_ends binary"


def pack_links(links: DataFrame, parts: Mapping[int, range]) -> DataFrame:
    """Pack ``links`` into tiles, given each block's partition IDs in ``parts``.

    Each edge runs from position ``source`` in its ``part`` to a ``position`` in a ``block``, and
    contributes the fraction ``share`` of its source's score.
    """

    def pack_tile(tile: pa.Table) -> pa.Table:
        sources = tile["source"].to_numpy()
        positions, targets = np.unique(tile["position"].to_numpy(), return_inverse=True)
        return pa.table(
            {
                **_address_columns(tile["block"][0].as_py(), parts, positions),
                "part": tile["part"][:1],
                "span": pa.array([sources.max() + 1], pa.int32()),
                "sources": [sources.tobytes()],
                "targets": [targets.astype(np.int32).tobytes()],
                "shares": [tile["share"].to_numpy().tobytes()],
            }
        )

    # Spark sorts on a single numeric key much faster than on two columns.
    tile_id = F.shiftleft(F.col("part").cast("bigint"), 32) + F.col("block")
    return (
        links.withColumn("tile", tile_id)
        .groupBy("tile")
        .applyInArrow(pack_tile, _TILE_SCHEMA)
    )


def initial_state(
    nodes: DataFrame, parts: Mapping[int, range], damping: float
) -> DataFrame:
    """Build one flow per block that sets all scores to 1; ``dead_ends`` flags dangling nodes."""

    def pack_block(block: pa.Table) -> pa.Table:
        is_dangling = block.sort_by("position")["dead_end"].to_numpy()
        return pa.table(
            {
                **_address_columns(
                    block["block"][0].as_py(), parts, np.arange(len(block))
                ),
                "amounts": [np.full(len(block), damping, np.float64).tobytes()],
                "dead_ends": [is_dangling.tobytes()],
            }
        )

    return (
        nodes.select("block", "position", "dead_end")
        .groupBy("block")
        .applyInArrow(pack_block, _STATE_SCHEMA)
    )


def step(
    tiles: DataFrame,
    flows: DataFrame,
    part_count: int,
    damping: float,
    scale: float = 1.0,
) -> DataFrame:
    """Advance ``flows`` by one step, first multiplying their scores by ``scale``."""

    def propagate_scores(part_tiles: pa.Table, inflows: pa.Table) -> pa.Table:
        span = part_tiles["span"].to_numpy().max(initial=0)
        scores = scale * (1 - damping + _sum_inflows(inflows, span))
        links = zip(
            _decode_arrays(part_tiles["sources"], np.int32),
            _decode_arrays(part_tiles["targets"], np.int32),
            _decode_arrays(part_tiles["shares"], np.float64),
        )
        outflows = [
            np.bincount(dst, scores.take(src) * shares).tobytes()
            for src, dst, shares in links
        ]
        addresses = part_tiles.select(["block", "parts", "positions"])
        return addresses.append_column("amounts", pa.array(outflows, pa.binary()))

    part_flows = flows.select(F.explode("parts").alias("part"), "positions", "amounts")
    part_flows = part_flows.repartitionById(part_count, "part")
    return (
        tiles.groupBy("part")
        .cogroup(part_flows.groupBy("part"))
        .applyInArrow(propagate_scores, _FLOW_SCHEMA)
    )


def next_state(
    state: DataFrame, flows: DataFrame, damping: float, scale: float
) -> DataFrame:
    """Sum each block's ``flows`` and compare the scores with those in ``state`` times ``scale``.

    Also returns each block's maximum relative ``change``, the ``sum`` of its scores, and the score
    mass that will teleport in the next step (``jump``).
    """

    def update_block(prev_state: pa.Table, inflows: pa.Table) -> pa.Table:
        (is_dangling,) = _decode_arrays(prev_state["dead_ends"], np.bool_)
        amounts = _sum_inflows(inflows, len(is_dangling))
        scores = 1 - damping + amounts
        prev_scores = scale * (1 - damping + _sum_inflows(prev_state, len(is_dangling)))
        return pa.table(
            {
                **{
                    name: prev_state[name]
                    for name in ("block", "parts", "positions", "dead_ends")
                },
                "amounts": [amounts.tobytes()],
                "change": [np.abs(prev_scores / scores - 1).max()],
                "sum": [scores.sum()],
                "jump": [(np.where(is_dangling, 1, 1 - damping) * scores).sum()],
            }
        )

    flows_by_block = flows.select(
        F.col("block").alias("to"), "positions", "amounts"
    ).groupBy("to")
    schema = f"{_STATE_SCHEMA}, change double, sum double, jump double"
    return (
        state.groupBy("block")
        .cogroup(flows_by_block)
        .applyInArrow(update_block, schema)
    )


def unpack_scores(state: DataFrame, damping: float) -> DataFrame:
    """Unpack ``state`` into one ``(block, position, score)`` row per node."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, amounts in zip(
                batch["block"], _decode_arrays(batch["amounts"], np.float64)
            ):
                key_arrays = pa.repeat(block, len(amounts)), np.arange(
                    len(amounts), dtype=np.int32
                )
                names = ["block", "position", "score"]
                yield pa.record_batch([*key_arrays, 1 - damping + amounts], names)

    schema = "block int, position int, score double"
    return state.select("block", "amounts").mapInArrow(unpack_batches, schema)


def _address_columns(
    block: int, parts: Mapping[int, range], positions: np.ndarray
) -> dict:
    return {
        "block": pa.array([block], pa.int32()),
        "parts": pa.array([list(parts[block])], pa.list_(pa.int32())),
        "positions": [positions.astype(np.int32).tobytes()],
    }


def _sum_inflows(flows: pa.Table, span: int) -> np.ndarray:
    """Sum one block's inflows by node position, zero-padded to a length of at least ``span``."""
    if not len(flows):
        return np.zeros(span)
    positions = np.concatenate(
        _decode_arrays(flows["positions"], np.int32), dtype=np.intp
    )
    return np.bincount(
        positions, np.concatenate(_decode_arrays(flows["amounts"], np.float64)), span
    )


def _decode_arrays(column: pa.Array | pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]
