"""Shortest distances by breadth-first search (BFS) over nodes connected through shared hubs.

Such a graph has a dense core, which BFS traverses in a few layers, and many sparse chains, which
would cost one Spark job per hop. The graph is therefore split into connected components, and each
small component is fully searched in a single task. In larger ones, BFS advances layer by layer and
removes visited hubs until the remaining graph also splits into small components.
"""

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.components import connected_components
from veedor.operators.joins import lookup_join
from veedor.operators.rows import union_all
from veedor.operators.staging import materialize, staging

# Components with up to this many memberships are searched in a single task.
MAX_MEMBERSHIPS_PER_TASK = 500_000

# BFS layers to expand before first recomputing components; the number doubles each round.
_INITIAL_BFS_LAYERS = 3


def _bfs_per_component(components: DataFrame, hops: int) -> DataFrame:
    """Run BFS per component from nodes with an ``origin``, at depth ``hops``; return new nodes."""

    def run_bfs(table: pa.Table) -> pa.Table:
        nodes_by_hub = defaultdict(list)
        hubs_by_node = defaultdict(list)
        frontier = {}
        for row in table.to_pylist():
            nodes_by_hub[row["hub"]].append(row["node"])
            hubs_by_node[row["node"]].append(row["hub"])
            if row["origin"] is not None:
                frontier[row["node"]] = row["origin"]
        # The queue stays ordered by hops and origin, so the first visit to a node is optimal.
        queue = [
            (node, hops, frontier[node]) for node in sorted(frontier, key=frontier.get)
        ]
        visited = set(frontier)
        for node, distance, origin in queue:
            for hub in hubs_by_node[node]:
                unvisited = set(nodes_by_hub.pop(hub, ())) - visited
                visited |= unvisited
                queue += [(neighbour, distance + 1, origin) for neighbour in unvisited]
        arrow_type = table["node"].type
        schema = pa.schema(
            {"node": arrow_type, "hops": pa.int32(), "origin": arrow_type}
        )
        discovered = [
            dict(zip(schema.names, entry)) for entry in queue[len(frontier) :]
        ]
        return pa.Table.from_pylist(discovered, schema)

    node_type = components.schema["node"].dataType.simpleString()
    output_schema = f"node {node_type}, hops int, origin {node_type}"
    return components.groupBy("component").applyInArrow(run_bfs, output_schema)


def _reachable_memberships(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return memberships reachable from the frontier, with their ``component`` and its ``weight``."""
    anchors = edges.groupBy("hub").agg(*named_columns(anchor="min(node)"))
    components = connected_components(
        lookup_join(edges, anchors, "hub").select("node", "anchor")
    )
    joined_df = edges.join(components.drop("size"), "node").join(
        frontier.drop("hops"), "node", "left"
    )
    stats = joined_df.groupBy("component").agg(
        *named_columns(weight="count(*)", entries="count(origin)")
    )
    return lookup_join(
        joined_df, stats.filter("entries > 0").drop("entries"), "component", "inner"
    )


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Advance BFS by one hop; return the memberships of unvisited hubs and the next frontier."""
    min_aggs = named_columns(hops="min(hops)", origin="min(origin)")
    visited_hubs = stage(edges.join(frontier, "node").groupBy("hub").agg(*min_aggs))
    neighbours = edges.join(visited_hubs, "hub").selectExpr(
        "node", "hops + 1 AS hops", "origin"
    )
    next_frontier = (
        neighbours.groupBy("node").agg(*min_aggs).join(frontier, "node", "anti")
    )
    return stage(edges.join(visited_hubs, "hub", "anti")), stage(next_frontier)


def nearest_sources(
    memberships: DataFrame,
    sources: DataFrame,
    max_task_rows: int = MAX_MEMBERSHIPS_PER_TASK,
) -> DataFrame:
    """Return each reachable ``node`` with its nearest source (``origin``) and distance in ``hops``.

    ``memberships`` has the columns ``node`` and ``hub``; nodes that share a hub are adjacent. Ties
    resolve to the smallest source. ``max_task_rows`` affects the execution plan, not the result.
    """
    valid_memberships = memberships.dropna(subset=["node", "hub"])
    with staging() as stage:
        edges = stage(
            valid_memberships.selectExpr("node", "to_json(struct(hub)) AS hub")
        )
        frontier = stage(
            sources.selectExpr("node", "0 AS hops", "node AS origin").distinct()
        )
        results, hops, num_layers = [frontier], 0, _INITIAL_BFS_LAYERS
        while not frontier.isEmpty():
            reachable = stage(_reachable_memberships(edges, frontier))
            results.append(
                _bfs_per_component(reachable.filter(f"weight <= {max_task_rows}"), hops)
            )
            edges = reachable.filter(f"weight > {max_task_rows}").select("node", "hub")
            if edges.isEmpty():
                break
            hop_limit = hops + num_layers
            while hops < hop_limit and not frontier.isEmpty():
                edges, frontier = _expand_frontier(edges, frontier, stage)
                results.append(frontier)
                hops += 1
            results, num_layers = [stage(union_all(results))], 2 * num_layers
        return materialize(union_all(results))
