"""Test graph algorithms against breadth-first search and NumPy reference implementations."""

from collections import defaultdict
from itertools import count, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.operators import graphs
from storepulse.queries import journeys, logins
from tests.support import connect_duckdb, frame, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write synthetic logins: a long chain of shared IPs, one high-degree IP and isolated users."""
    chain_logins = [
        (user, f"link-{user + offset}") for user in range(-300, 12) for offset in (0, 1)
    ]
    hub_logins = [(user, "gateway") for user in range(100, 400)]
    isolated_logins = [
        (500, "own"),
        (501, ""),
        (502, ""),
        (503, None),
        (None, "own"),
        (None, "gateway"),
    ]
    rows = [
        (seq, *pair, "fail", None)
        for seq, pair in enumerate(chain_logins * 2 + hub_logins + isolated_logins)
    ]
    rows.append((-1, 500, "gateway", "success", 0))
    reviews = [
        (-36, True, True),
        (4, True, False),
        (399, True, False),
        (9_000, True, False),
    ]
    tables = {"login_events": rows, "account_reviews": [*reviews, (500, None, False)]}
    return write_tables(tmp_path_factory.mktemp("chain"), tables)


def build_account_graph(data_dir):
    sql = "SELECT user_id, ip FROM login_events WHERE event_type = 'fail' AND ip <> ''"
    users_by_ip = defaultdict(set)
    ips_by_user = defaultdict(set)
    for user, ip in (
        connect_duckdb(data_dir).sql(f"{sql} AND user_id IS NOT NULL").fetchall()
    ):
        users_by_ip[ip].add(user)
        ips_by_user[user].add(ip)
    return {
        user: set().union(*map(users_by_ip.get, ips))
        for user, ips in ips_by_user.items()
    }, ips_by_user


def compute_shortest_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency.get(node, set()) - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


@pytest.mark.parametrize("folder", ["chain_dir", "medium_dir", "empty_dir"])
def test_attack_rings_match_connected_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    adjacency, ips_by_user = build_account_graph(data_dir)
    components = {
        user: compute_shortest_distances(user, adjacency) for user in adjacency
    }
    assert collect_sorted_rows(logins.login_attack_rings(spark, data_dir)) == sorted(
        (
            user,
            min(component),
            len(component),
            len(set().union(*map(ips_by_user.get, component))),
        )
        for user, component in components.items()
    )


@pytest.mark.parametrize("folder", ["chain_dir", "medium_dir", "empty_dir"])
def test_hops_to_takeover_match_bfs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    adjacency, _ = build_account_graph(data_dir)
    candidates_by_user = defaultdict(list)
    sources = connect_duckdb(data_dir).sql(
        "SELECT user_id FROM account_reviews WHERE taken_over"
    )
    for (source,) in sources.fetchall():
        for user, hops in compute_shortest_distances(source, adjacency).items():
            candidates_by_user[user].append((hops, source))
    expected = sorted(
        (user, *min(candidates)) for user, candidates in candidates_by_user.items()
    )
    assert collect_sorted_rows(logins.takeover_distance(spark, data_dir)) == expected


def test_nearest_sources_handles_chains_cliques_and_cycles(spark):
    rng = Random(3)
    node_ids = count(100)
    sources = [0, 1, 105]
    paths = [[-1, -2, -3, -4, -5, -1]]
    for _ in range(45):
        inner_nodes = [next(node_ids) for _ in range(rng.choice([0, 0, 1, 2, 5, 20]))]
        paths.append([rng.randrange(25), *inner_nodes, rng.randrange(25)])
    groups = [set(pair) for path in paths for pair in pairwise(path)]
    groups += [set(rng.sample(range(30), 4)) for _ in range(3)]
    adjacency = defaultdict(set)
    candidates_by_node = defaultdict(list)
    rows = [(node, group_id) for group_id, group in enumerate(groups) for node in group]
    for node, group_id in rows:
        adjacency[node] |= groups[group_id]
    for source in sources:
        for node, hops in compute_shortest_distances(source, adjacency).items():
            candidates_by_node[node].append((hops, source))

    memberships_df = frame(spark, "node bigint, group bigint", rows)
    result_df = graphs.nearest_sources(
        memberships_df, frame(spark, "node bigint", zip(sources))
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    materialize_calls = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda *args: materialize_calls.append(args) or original_materialize(*args),
    )
    edges_df = frame(
        spark, "a bigint, b bigint", [(node, node + 1) for node in range(2_000)]
    )
    component_sizes_df = (
        graphs.connected_components(edges_df).groupBy("component").count()
    )
    assert collect_sorted_rows(component_sizes_df, "count") == [(2_001,)]
    assert len(materialize_calls) < 40


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
def test_item_pagerank_matches_stationary_distribution(
    spark, request, monkeypatch, folder
):
    monkeypatch.setattr(graphs, "HUB_LINKS", 3)
    data_dir = request.getfixturevalue(folder)
    connection = connect_duckdb(data_dir)
    viewed_items = connection.sql(
        "SELECT DISTINCT item_id FROM behavior_events WHERE behavior = 'pv' "
        "AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL"
    )
    item_index = {item: i for i, (item,) in enumerate(viewed_items.fetchall())}
    weights = np.zeros((len(item_index), len(item_index)))
    for item, next_item, weight in connection.sql(journeys.ITEM_MOVES_SQL).fetchall():
        weights[item_index[next_item], item_index[item]] = weight
    damped_transitions = 0.85 * weights / np.maximum(weights.sum(axis=0), 1)
    raw_scores = np.linalg.solve(
        np.eye(len(item_index)) - damped_transitions, np.ones(len(item_index))
    )
    expected = dict(zip(item_index, raw_scores / raw_scores.sum()))
    assert dict(
        collect_sorted_rows(journeys.item_flow_rank(spark, data_dir))
    ) == pytest.approx(expected, 1e-7)


def test_pagerank_shuffles_per_block_and_splits_hub_edges_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "HUB_LINKS", 3)
    monkeypatch.setattr(graphs, "BLOCK_SIZE", 600)
    rng, num_nodes = Random(4), 2_000
    edges = [(0, node, 1) for node in range(1, num_nodes)] + [(1, 2, 1), (2, 1, 5)]
    edges += [
        (rng.randrange(3, num_nodes), rng.randrange(num_nodes), 2) for _ in range(3_000)
    ]
    edges += edges[-50:]
    first_step_stats = {}
    original_step = graphs.packed_walk.step

    def spy_step(tiles_df, *args):
        contributions_df = original_step(tiles_df, *args)
        if not first_step_stats:
            edge_counts_df = tiles_df.groupBy("part").agg(
                F.sum(F.length("shares") / 8).alias("links")
            )
            first_step_stats["links"] = [
                num_edges
                for (num_edges,) in collect_sorted_rows(edge_counts_df, "links")
            ]
            first_step_stats["flows"] = collect_sorted_rows(contributions_df, "block")
        return contributions_df

    monkeypatch.setattr(graphs.packed_walk, "step", spy_step)
    nodes_df = frame(spark, "node bigint", zip(range(num_nodes)))
    edges_df = frame(spark, "source bigint, target bigint, weight bigint", edges)
    scores = dict(
        collect_sorted_rows(
            graphs.page_rank(nodes_df, edges_df, damping=0.5, tolerance=1e-7)
        )
    )

    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[target, source] += weight
    damped_transitions = 0.5 * weights / np.maximum(weights.sum(axis=0), 1)
    raw_scores = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions, np.ones(num_nodes)
    )
    assert scores == pytest.approx(dict(enumerate(raw_scores / raw_scores.sum())), 1e-7)
    edge_counts = first_step_stats["links"]
    contribution_blocks = first_step_stats["flows"]
    assert sum(edge_counts) == len(edges) and max(edge_counts) < num_nodes / 2
    assert len(contribution_blocks) <= len(edge_counts) * len(set(contribution_blocks))
