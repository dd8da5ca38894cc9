"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration
merges every node into the node with the smallest hash among itself and its neighbours. This roughly
halves a chain regardless of node ID order, and completed components drop out, so each iteration
processes less data. Neighbours are aggregated to a minimum, never collected. Overhead would dominate
the final iterations, so a single task runs union-find once the graph is small enough.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join, remap_values
from veedor.operators.staging import materialize, staging

MAX_EDGES_PER_TASK = 200_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(*named_columns(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS name)" for endpoint in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({a}, {b}) AS candidate"
        )
        .groupBy("node")
        .agg(*named_columns(leader="min(candidate).name"))
    )


def _union_find(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a small graph to its ``leader``, the smallest node in its component."""

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: object) -> object:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for endpoints in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted(map(find_root, endpoints))
                parents[max_root] = min_root
        if parents:
            columns = {"node": list(parents), "leader": list(map(find_root, parents))}
            yield pa.record_batch(
                columns, pa.schema(dict.fromkeys(columns, batch["a"].type))
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        assign_leaders, f"node {node_type}, leader {node_type}"
    )


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` and component ``size`` of each ``node`` connected to another node.

    ``edges`` has two columns, one per endpoint. A component's ID is its smallest node.
    Contraction stops at ``task_edges`` edges; with 0, only Spark's built-in functions are used.
    """
    with staging() as stage:
        active_edges, mappings = stage(_normalize_edges(edges.toDF("a", "b"))), []
        while (edge_count := active_edges.count()) > task_edges:
            leaders = stage(_select_leaders(active_edges, seed=len(mappings)))
            active_edges = stage(
                _normalize_edges(remap_values(active_edges, leaders, "a", "b"))
            )
            mappings.append(leaders)
        mappings.append(
            _union_find(active_edges)
            if edge_count
            else active_edges.toDF("node", "leader")
        )
        roots = stage(
            reduce(
                lambda acc, mapping: remap_values(mapping, acc, "leader"),
                mappings[::-1],
            )
        )
        components = roots.groupBy("leader").agg(
            *named_columns(component="min(node)", size="count(*)")
        )
        return materialize(lookup_join(roots, components, "leader").drop("leader"))
