"""Test graph operators against brute-force results on small chain, hub and disconnected graphs."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_rows, run_sql
from veedor.network import queries
from veedor.operators import staging
from veedor.operators.communities import bipartite_communities
from veedor.operators.components import connected_components
from veedor.operators.pagerank import bipartite_pagerank
from veedor.operators.pairs import (
    doubly_linked_pairs,
    link_combinations,
    find_shared_links,
)
from veedor.operators.paths import nearest_sources
from veedor.plain_sql import build_statement
from veedor.sources.literals import create_local_dataframe

WEIGHTED_EDGE_SCHEMA = "a STRING, b STRING, weight BIGINT"


def _shortest_distances(edges, start):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def _make_irregular_graph():
    """Build a bipartite graph with three clusters joined by a hub and an isolated high-weight edge.

    Some node names appear on both sides of the graph.
    """
    rng = random.Random(3)
    weights = Counter({("lone", "lone"): 10**7})
    for cluster, _ in itertools.product("xyz", range(40)):
        weights[f"{cluster}{rng.randrange(5)}", f"{cluster}{rng.randrange(12)}"] += 1
    weights.update((f"{cluster}0", "hub") for cluster in "xyz")
    return [(*pair, weight) for pair, weight in weights.items()]


def _load_buyer_supplier_edges(data_dir):
    return [
        row[:3] for row in run_sql(build_statement("buyer_supplier_edges"), data_dir)[1]
    ]


def _check_pagerank(edges, result):
    nodes = sorted({(True, a) for a, _, _ in edges} | {(False, b) for _, b, _ in edges})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[True, a], index[False, b]] = weights[
            index[False, b], index[True, a]
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )
    assert sorted(result) == nodes
    assert [result[node][0] for node in nodes] == (weights > 0).sum(axis=0).tolist()
    assert [result[node][1] for node in nodes] == pytest.approx(
        expected_scores, rel=5e-4
    )
    assert sum(score for _, score in result.values()) == pytest.approx(1, abs=1e-9)


def _modularity(edges, community):
    total_weight = sum(edge[2] for edge in edges)
    internal_weight = 0
    volumes = Counter()
    for a, b, weight in edges:
        internal_weight += weight * (community[True, a] == community[False, b])
        volumes[community[True, a]] += weight
        volumes[community[False, b]] += weight
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def _check_communities(edges, community, reported_modularity):
    baseline = {(True, a): a for a, _, _ in edges}
    for a, b, _ in sorted(edges, key=lambda edge: (-edge[2], edge[0])):
        baseline.setdefault((False, b), a)
    assert community.keys() == baseline.keys()
    assert reported_modularity == pytest.approx(_modularity(edges, community))
    assert reported_modularity >= _modularity(edges, baseline) - 1e-12
    labels = set(community.values())
    for label in labels:
        members = {node for node in community if community[node] == label}
        internal_edges = [
            pair for a, b, _ in edges if set(pair := ((True, a), (False, b))) <= members
        ]
        assert label == min(name for is_left, name in members if is_left)
        assert _shortest_distances(internal_edges, (True, label)).keys() == members
    for target, source in itertools.combinations(labels, 2):
        merged = {
            node: target if label == source else label
            for node, label in community.items()
        }
        assert _modularity(edges, merged) <= reported_modularity + 0.001


@pytest.mark.parametrize("task_edges", [0, 20, 1000])
def test_connected_components_with_shuffled_chain_hub_and_self_loops(spark, task_edges):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((200, n) for n in range(100, 130)),
        (7, 7),
        (300, 300),
    ]
    result_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a INT, b INT"), task_edges
    )
    connected_nodes = [*chain, *range(100, 130), 200]
    reachable = {node: _shortest_distances(edges, node) for node in connected_nodes}
    assert_rows(
        result_df,
        [(node, min(members), len(members)) for node, members in reachable.items()],
    )


@pytest.mark.parametrize(
    "task_memberships", [1000, 10], ids=["by task", "by layers at first"]
)
def test_nearest_sources_with_ties_and_unreachable_nodes(spark, task_memberships):
    hubs = [(1, 5), (2, 5), (5, 6, 7, 8), (8, 9), (9, 10), (10, 3, 11), (20, 21)]
    hubs += [
        *itertools.pairwise([7, *range(40, 46)]),
        (6, 9, *range(60, 66)),
        range(65, 72),
    ]
    sources = [2, 1, 3, 30, 1]
    memberships = [(node, hub) for hub, nodes in enumerate(hubs) for node in nodes]
    edges = [pair for nodes in hubs for pair in itertools.combinations(nodes, 2)]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in _shortest_distances(edges, source).items():
            candidates_by_node[node].append((hops, source))
    result_df = nearest_sources(
        create_local_dataframe(spark, memberships, "node INT, hub INT"),
        create_local_dataframe(spark, zip(sources), "node INT"),
        task_memberships,
    )
    assert_rows(
        result_df,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_nearest_sources_on_long_chain_needs_far_fewer_staging_writes_than_hops(
    spark, monkeypatch
):
    calls, original_write = [], staging._written
    monkeypatch.setattr(
        staging, "_written", lambda *args: calls.append(1) or original_write(*args)
    )
    chain = [(node + offset, node) for node in range(199) for offset in (0, 1)]
    memberships_df = create_local_dataframe(spark, chain, "node INT, hub INT")
    result_df = nearest_sources(
        memberships_df, create_local_dataframe(spark, [(0,)], "node INT")
    )
    assert_rows(result_df, [(node, node, 0) for node in range(200)])
    assert len(calls) < 40


def test_link_combinations_spreads_skewed_item_across_partitions(spark):
    links_df = spark.range(2000).selectExpr(
        "0 AS item",
        "id AS link",
        "id < 1000 AS is_first",
        "1000L AS firsts",
        "1e6 AS combinations",
    )
    partition_sizes = (
        link_combinations(links_df).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in partition_sizes) == 10**6
    assert max(size for _, size in partition_sizes) < 10**6 / 4


def test_doubly_linked_pairs_with_both_join_strategies(spark):
    rng = random.Random(5)
    items = range(25)
    # Items 0 and 1 have every link, so they exercise the neighbour-based join strategy.
    first_links, second_links = (
        {
            item: set(range(40) if item < 2 else rng.sample(range(40), 3))
            for item in items
        }
        for _ in range(2)
    )
    link_dfs = [
        create_local_dataframe(
            spark, [(i, n) for i in items for n in links[i]], "item INT, link INT"
        )
        for links in (first_links, second_links)
    ]
    expected = [
        (a, b, links is first_links, link)
        for a, b in itertools.combinations(items, 2)
        if first_links[a] & first_links[b] and second_links[a] & second_links[b]
        for links in (first_links, second_links)
        for link in links[a] & links[b]
    ]
    assert_rows(doubly_linked_pairs(*link_dfs), expected)

    pairs = [(0, 5), (6, 1), (7, 8), (9, 9), (3, 99)]
    assert_rows(
        find_shared_links(
            create_local_dataframe(spark, pairs, "a INT, b INT"), link_dfs[0]
        ),
        [
            (a, b, link)
            for a, b in pairs[:3]
            for link in first_links[a] & first_links[b]
        ],
    )


def test_pagerank_on_irregular_graph(spark):
    edges = _make_irregular_graph()
    rows = bipartite_pagerank(
        create_local_dataframe(spark, edges, WEIGHTED_EDGE_SCHEMA)
    ).collect()
    _check_pagerank(edges, {row[:2]: row[2:] for row in rows})


def test_pagerank_on_buyer_supplier_graph(spark, data_dir):
    rows = queries.centrality(spark, data_dir).collect()
    result = {(row.tipo == "entidad", row.nodo): row[2:] for row in rows}
    _check_pagerank(_load_buyer_supplier_edges(data_dir), result)


def test_communities_recover_loosely_connected_clusters(spark):
    edges = [edge for edge in _make_irregular_graph() if edge[0] != "lone"]
    result = bipartite_communities(
        create_local_dataframe(spark, edges, WEIGHTED_EDGE_SCHEMA)
    )
    community = {row[:2]: row.community for row in result.members.collect()}
    _check_communities(edges, community, result.modularity)
    assert set(community.values()) == {"x0", "y0", "z0"}


def test_communities_on_buyer_supplier_graph(spark, data_dir, store):
    rows = queries.communities(spark, data_dir, store.root).collect()
    community = {(row.tipo == "entidad", row.nodo): row.comunidad for row in rows}
    reported_modularity = store.read_report("communities")["modularity"]
    _check_communities(
        _load_buyer_supplier_edges(data_dir), community, reported_modularity
    )


def test_empty_graph_returns_empty_results(spark):
    empty_df = create_local_dataframe(spark, [], WEIGHTED_EDGE_SCHEMA)
    assert bipartite_pagerank(empty_df).isEmpty()
    assert bipartite_communities(empty_df).members.isEmpty()
    assert connected_components(empty_df.drop("weight")).isEmpty()
