"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized, so losing an executor costs at most one iteration. High-degree
nodes are never collected in a single task: aggregations combine map-side, and joins are written
so that adaptive query execution (AQE) can split their skewed partitions.
"""

from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from storepulse.functions.conditions import all_present
from storepulse.operators import packed_walk
from storepulse.operators.lookup import lookup
from storepulse.session import build_iterative_session
from storepulse.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_measured,
)

MERGE_RADIUS = 3
WALK_STEPS_PER_CHECK = 8
# Edges, even those of a single node, are split across tasks only above this count.
HUB_LINKS = 50_000
# Upper bound on the average block size (nodes plus edges), regardless of graph size.
BLOCK_SIZE = 2_000_000
# Split a block when hubs push its edge count above this multiple of the average block size.
BLOCK_SLACK = 1.5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    Each iteration contracts every node into the nearby node with the minimum hash. This removes a
    constant fraction of the nodes regardless of topology, so even a long chain converges in few
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    remaining_edges = materialize(edges.select("a", "b"), "edges")
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(
            materialize(
                _min_hash_neighbours(remaining_edges, seed=len(mappings)), "merges"
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, mappings[-1]), "edges"
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the minimum-hash node within ``MERGE_RADIUS`` hops."""
    pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("via"))
        for x in "ab"
        for y in "ab"
    ]
    adjacency = edges.select(F.inline(F.array(*pairs)))
    min_node = F.min_by("component", F.xxhash64("component", F.lit(seed))).alias(
        "component"
    )
    labels = adjacency.toDF("node", "component").groupBy("node").agg(min_node)
    for _ in range(MERGE_RADIUS - 1):
        labels = (
            lookup(adjacency, labels.toDF("via", "component"), ["via"])
            .groupBy("node")
            .agg(min_node)
        )
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def components_by_group(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, treating nodes in a ``group`` as connected.

    Each member is linked only to its group's minimum node, which yields the same components as
    linking all members pairwise.
    """
    hubs = memberships.groupBy("group").agg(F.min("node").alias("b"))
    return connected_components(
        lookup(memberships, hubs, ["group"]).withColumnRenamed("node", "a")
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the smallest source. Two nodes are one hop apart if they share a ``group``. Labels
    propagate through groups, which avoids a pairwise join of their members, and traverse an entire
    chain in one iteration. Nodes are pruned once their label is final, so each iteration processes
    only unsettled nodes.
    """
    label, best = F.col("label"), F.col("best")
    source_label = F.struct(F.lit(0).alias("hops"), F.col("node").alias("source"))
    frontiers = [
        materialize(
            sources.select("node", source_label.alias("label")).distinct(), "reached"
        )
    ]
    checkpointer = IterationCheckpointer("routes")
    min_hops = 0
    routes = _build_routes(memberships, frontiers[0]).withColumn(
        "best", F.when(F.lit(False), source_label)
    )
    routes = checkpointer.store(routes)
    while min_hops is not None:
        labelled = routes.join(frontiers[-1], "node", "left").withColumn(
            "best", F.coalesce(label, best)
        )
        by_group = labelled.filter(all_present("group", "label")).groupBy("group")
        messages = by_group.agg(F.min(label).alias("label")).unionByName(
            frontiers[-1].toDF("via", "label"), allowMissingColumns=True
        )
        unsettled = labelled.filter(best.isNull() | (best.hops > min_hops)).drop(
            "label"
        )
        candidates = checkpointer.store(lookup(unsettled, messages, ["group", "via"]))

        new_label = label.withField("hops", label.hops + F.col("length"))
        improved = candidates.filter(
            label.isNotNull() & (best.isNull() | (new_label < best))
        )
        frontier = improved.groupBy("node").agg(F.min(new_label).alias("label"))
        frontier, metrics = materialize_measured(
            frontier, "reached", hops=F.min(label.hops)
        )
        frontiers.append(frontier)
        routes = candidates.drop("label")
        min_hops = metrics["hops"]
    nearest = (
        reduce(DataFrame.union, frontiers)
        .groupBy("node")
        .agg(F.min(label).alias("label"))
    )
    return nearest.select("node", "label.*")


def _build_routes(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Build the routes to each ``node``, from a ``group`` or ``via`` a node, with their ``length``.

    Two-member groups become plain edges, and single-member groups are dropped.
    """
    members = materialize(memberships.select("node", "group").distinct(), "memberships")
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("a"), F.max("node").alias("b")
    )
    large_group_members = lookup(
        members, groups.filter("size > 2").select("group"), ["group"], "left_semi"
    )
    both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "via")
    links = materialize(
        groups.filter("size = 2").select(both_directions).distinct(), "links"
    )
    junctions = large_group_members.select("node").union(sources.select("node"))
    group_routes = large_group_members.withColumn("length", F.lit(1))
    return group_routes.unionByName(
        _compress_chains(links, junctions), allowMissingColumns=True
    )


def _compress_chains(links: DataFrame, junctions: DataFrame) -> DataFrame:
    """Extend each edge ``(node, via)`` past all degree-2 nodes that are not ``junctions``.

    Pointer jumping doubles the ``length`` of unfinished paths in each iteration. If an iteration
    finishes none, the remaining paths lie on unreachable cycles and are dropped.
    """
    neighbours = links.groupBy("node").agg(F.count("*"), F.min("via"), F.max("via"))
    neighbours = neighbours.join(junctions, "node", "left_anti").toDF(
        "via", "ways", "one", "other"
    )
    next_hop = F.when(F.col("node") == F.col("one"), F.col("other")).otherwise(
        F.col("one")
    )
    paths = links.join(neighbours.filter("ways = 2"), "via", "left").select(
        "node",
        F.col("via").alias("first"),
        "via",
        next_hop.alias("onward"),
        F.lit(1).alias("length"),
    )
    prev_unfinished = None
    while True:
        paths, metrics = materialize_measured(
            paths, "chains", unfinished=F.count("onward")
        )
        if metrics["unfinished"] in (0, prev_unfinished):
            return paths.filter(F.col("onward").isNull()).select(
                "node", "via", "length"
            )
        prev_unfinished = metrics["unfinished"]
        extensions = paths.toDF("via", "onward", "end", "beyond", "more")
        length = F.col("length") + F.coalesce("more", F.lit(0))
        paths = (
            paths.join(extensions, ["via", "onward"], "left")
            .select("node", "first", F.coalesce("end", "via"), "beyond", length)
            .toDF(*paths.columns)
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` (stationary probability) of each ``node``.

    With probability ``damping`` a random walk follows one of the ``edges``
    ``(source, target, weight)`` in proportion to weight. Otherwise, and at dangling nodes, it
    teleports to any of the ``nodes``, which must be distinct. Iteration stops when the maximum
    relative change in score is at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie in [0, 1) and the tolerance must be positive"
        )
    caller_session = edges.sparkSession
    edges = materialize(edges.filter(F.col("weight").isNotNull()), "edges")
    nodes = _partition_nodes(nodes, edges)
    block_stats = nodes.groupBy("block").agg(F.count("*"), F.sum("links")).collect()
    if not block_stats:
        return nodes.select("node", F.lit(0.0).alias("score"))
    parts = _assign_block_partitions(block_stats)
    part_count = sum(map(len, parts.values()))
    node_count = sum(size for _, size, _ in block_stats)

    iterative_session = build_iterative_session(caller_session)
    state = materialize(
        packed_walk.initial_state(nodes, parts, damping), "scores", iterative_session
    )
    tiles = packed_walk.pack_links(
        _partition_edges(edges, nodes, parts, damping), parts
    )
    tiles = materialize(tiles, "links", iterative_session).repartitionById(
        part_count, "part"
    )
    tiles = tiles.sortWithinPartitions("part").persist()
    try:
        scores = _iterate_until_converged(
            tiles, state, part_count, node_count, damping, tolerance
        )
        scores = materialize(scores, "scores", caller_session)
    finally:
        tiles.unpersist()
    return nodes.join(scores, ["block", "position"]).select("node", "score")


def _partition_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Hash-partition the nodes, assigning each ``node`` a ``block`` and a ``position`` in it.

    Also adds the node's out-degree as ``links`` and its outgoing edge weight as ``total``.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"), F.count("*").alias("links")
    )
    nodes = (
        nodes.toDF("node").filter(all_present("node")).join(outgoing, "node", "left")
    )
    graph_size = F.coalesce(F.sum(F.col("links") + 1), F.lit(1))
    nodes, metrics = materialize_measured(
        nodes.fillna({"links": 0}), "nodes", size=graph_size
    )
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    task_waves = ceil(metrics["size"] / (cores * BLOCK_SIZE))
    block_count = min(task_waves * cores, ceil(metrics["size"] / HUB_LINKS))
    block_window = Window.partitionBy("block").orderBy("node")
    partitioned = (
        nodes.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(block_count)).cast("int")
        )
        .withColumn("position", F.row_number().over(block_window) - 1)
        .withColumn("dead_end", F.col("links") == 0)
    )
    return materialize(partitioned, "nodes")


def _assign_block_partitions(
    block_stats: list[tuple[int, int, int]],
) -> dict[int, range]:
    """Map each block to its partition IDs, given ``(block, node_count, edge_count)`` rows."""
    avg_size = sum(
        node_count + edge_count for _, node_count, edge_count in block_stats
    ) / len(block_stats)
    max_edges = max(HUB_LINKS, BLOCK_SLACK * avg_size)
    parts, next_id = {}, 0
    for block, _, edge_count in sorted(block_stats):
        parts[block] = range(next_id, next_id + max(1, ceil(edge_count / max_edges)))
        next_id = parts[block].stop
    return parts


def _partition_edges(
    edges: DataFrame, nodes: DataFrame, parts: dict[int, range], damping: float
) -> DataFrame:
    """Replace node IDs with positions and assign each edge to a ``part`` of its source's block."""
    ranges = [
        {"block": block, "first": ids[0], "parts": len(ids)}
        for block, ids in parts.items()
    ]
    ranges = F.broadcast(
        edges.sparkSession.createDataFrame(pa.Table.from_pylist(ranges))
    )
    sources = nodes.join(ranges, "block").select(
        "node", "position", "total", "first", "parts"
    )
    out_edges = edges.join(
        sources.withColumnRenamed("node", "source"), "source"
    ).select(
        (F.col("first") + F.pmod(F.hash("target"), "parts")).cast("int").alias("part"),
        F.col("position").alias("source"),
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("total")).cast("double").alias("share"),
    )
    return out_edges.join(nodes.select("node", "block", "position"), "node").drop(
        "node"
    )


def _iterate_until_converged(
    tiles: DataFrame,
    state: DataFrame,
    part_count: int,
    node_count: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    metric_exprs = F.max("change").alias("change"), *(
        F.sum(x).alias(x) for x in ("sum", "jump")
    )
    checkpointer = IterationCheckpointer("scores")
    scale = 1.0
    while True:
        flows = packed_walk.step(tiles, state, part_count, damping, scale)
        for _ in range(WALK_STEPS_PER_CHECK - 1):
            flows = packed_walk.step(tiles, flows, part_count, damping)
        observation = Observation()
        state = packed_walk.next_state(state, flows, damping, scale)
        state = checkpointer.store(state.observe(observation, *metric_exprs))
        metrics = observation.get
        if metrics["change"] <= tolerance:
            scores = packed_walk.unpack_scores(state, damping)
            return scores.withColumn("score", F.col("score") / metrics["sum"])
        scale = (1 - damping) * node_count / metrics["jump"]
