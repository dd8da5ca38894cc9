"""PageRank for an undirected, weighted bipartite graph.

Right-side scores are derived from left-side scores, so only the left side is iterated, two hops at
a time. The two-hop operator has real eigenvalues between 0 and the squared damping factor, so
Chebyshev acceleration converges in under ten iterations where power iteration needs sixty.

A node's ``flow`` is its score per unit of edge weight, scaled so that scores average 1.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.operators.joins import lookup_join
from veedor.operators.staging import materialize, staging


def _chebyshev_updates(damping: float) -> Iterator[str]:
    """Yield SQL for each iteration's next flow, in terms of ``previous``, ``flow`` and ``image``."""
    max_eigenvalue = damping**2
    relaxation = 2 / (2 - max_eigenvalue)
    spectral_radius = max_eigenvalue / (2 - max_eigenvalue)
    relaxed_flow = f"flow + {literal(relaxation)} * (image - flow)"
    yield relaxed_flow
    momentum = 2.0
    while True:
        momentum = 1 / (1 - spectral_radius**2 * momentum / 4)
        yield f"previous + {literal(momentum)} * ({relaxed_flow} - previous)"


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return ``is_left``, ``node``, ``degree`` and PageRank ``score`` per node; scores sum to 1.

    ``edges`` has one row per pair: left node, right node and a positive weight. Iteration stops
    when no node's residual exceeds ``tolerance`` times its constant term, which guarantees that
    every score's relative error is within ``tolerance``.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and the tolerance above 0")
    damping_lit = literal(damping)
    teleport_lit = literal(1 - damping)
    with staging() as stage:
        edges = stage(edges.toDF("node", "other", "weight"))
        right_strengths = edges.groupBy("other").agg(
            *named_columns(other_strength="sum(weight)")
        )
        edges = stage(lookup_join(edges, right_strengths, "other"))

        # A right node of degree 1 returns all flow to its only neighbour, so it needs no join.
        shared_edges = edges.filter("weight < other_strength")
        left_nodes = edges.groupBy("node").agg(
            *named_columns(
                degree="count(*)",
                strength="sum(weight)",
                exclusive="sum(IF(weight = other_strength, weight, 0))",
                constant=f"{teleport_lit} * (1 + {damping_lit} * sum(weight / other_strength)) / sum(weight)",
            )
        )
        initial_flow = f"constant / {literal(1 - damping**2)}"
        state = stage(
            left_nodes.select(
                "*", *named_columns(previous=initial_flow, flow=initial_flow)
            )
        )

        for update_expr in _chebyshev_updates(damping):
            right_inflow = (
                shared_edges.join(state.select("node", "flow"), "node")
                .groupBy("other")
                .agg(*named_columns(gathered="sum(weight * flow / other_strength)"))
            )
            left_inflow = (
                lookup_join(shared_edges, right_inflow, "other", "inner")
                .groupBy("node")
                .agg(*named_columns(returned="sum(weight * gathered)"))
            )
            two_hop_flow = "(exclusive * flow + coalesce(returned, 0)) / strength"
            state = stage(
                state.join(left_inflow, "node", "left").selectExpr(
                    "* EXCEPT (returned)",
                    f"constant + {damping_lit} * {damping_lit} * {two_hop_flow} AS image",
                )
            )
            if state.filter(
                f"abs(image - flow) > {literal(tolerance)} * constant"
            ).isEmpty():
                break
            state = state.select(
                *left_nodes.columns, *named_columns(previous="flow", flow=update_expr)
            )

        left_scores = state.selectExpr(
            "true AS is_left", "node", "degree", "strength * image AS score"
        )
        right_scores = (
            edges.join(state.select("node", "image"), "node")
            .groupBy("other")
            .agg(
                *named_columns(
                    degree="count(*)",
                    score=f"{teleport_lit} + {damping_lit} * sum(weight * image)",
                )
            )
        )
        scores = materialize(left_scores.union(right_scores.selectExpr("false", "*")))
    return scores.selectExpr(
        "is_left", "node", "degree", f"score / {scores.count() or 1} AS score"
    )
