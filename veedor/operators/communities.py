"""Community detection on an undirected, weighted bipartite graph by greedy modularity maximization.

Each left node starts in its own community, and each right node joins its highest-weight neighbor.
Communities then merge in batches along edges, so each stays connected and modularity only increases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join, remap_values
from veedor.operators.staging import materialize, staging


@dataclass(frozen=True)
class CommunityResult:
    """Community assignments and their modularity.

    ``members`` has columns ``is_left``, ``node`` and ``community``. Each community is labeled by
    its smallest left node.
    """

    members: DataFrame
    modularity: float


def _contract_graph(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Sum edge weights between each pair of communities and within each community."""
    endpoints = named_columns(
        a=f"least({src_column}, {dst_column})",
        b=f"greatest({src_column}, {dst_column})",
    )
    return edges.groupBy(*endpoints).agg(*named_columns(weight="sum(weight)"))


def _volumes(edges: DataFrame, total_weight: int) -> DataFrame:
    """Compute each community's total and internal weighted degree as fractions of graph volume.

    Integer weights are summed before dividing, so a recomputed task breaks ties deterministically.
    """
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS community", "weight", "a = b AS is_inside"
    )
    return endpoints.groupBy("community").agg(
        *named_columns(
            volume=f"sum(weight) / {2 * total_weight}",
            inside=f"sum(IF(is_inside, weight, 0)) / {2 * total_weight}",
        )
    )


def _select_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """Select community merges that increase modularity even when applied simultaneously.

    Each community selects its highest-gain merge, with the lower-volume side as the source
    (``guest``) and the other as the target (``host``). A source is merged only if its target is not
    itself merged elsewhere. Sources with the same target may have no edges between them, so all but
    the best must gain more than their share of the potential modularity loss. The merge with the
    highest overall gain is always included.
    """
    volumes = _volumes(edges, total_weight).select("community", "volume")
    with_volumes = lookup_join(
        lookup_join(edges, volumes.toDF("a", "of_a"), "a"),
        volumes.toDF("b", "of_b"),
        "b",
    )
    merge_struct = """struct(
        gain, IF(of_a < of_b, a, b) AS guest, IF(of_a < of_b, b, a) AS host,
        least(of_a, of_b) AS volume
    )"""
    best_merges = (
        with_volumes.selectExpr(
            "*", f"weight / {total_weight} - 2 * of_a * of_b AS gain"
        )
        .filter("a <> b AND gain > 0")
        .selectExpr("*", "explode(array(a, b)) AS community")
        .groupBy("community")
        .agg(*named_columns(best=f"max({merge_struct})"))
        .select("community", "best.*")
    )
    merge_targets = best_merges.groupBy("host").agg(
        *named_columns(
            favourite="max(IF(community = host, guest, NULL))", crowd="sum(volume)"
        )
    )
    return (
        lookup_join(best_merges.filter("community = guest"), merge_targets, "host")
        .filter(
            "favourite IS NOT NULL AND (guest = favourite OR gain > volume * (crowd - volume))"
        )
        .select("guest", "host", "gain")
    )


def bipartite_communities(edges: DataFrame, min_gain: float = 0.001) -> CommunityResult:
    """Detect communities, stopping when an iteration would gain at most ``min_gain`` in modularity.

    ``edges`` must have one row per pair: left node, right node and a positive integer weight.
    """
    with staging() as stage:
        edges = stage(edges.toDF("node", "other", "weight"))
        total_weight = edges.selectExpr("sum(weight)").first()[0] or 1
        best_neighbors = stage(
            edges.groupBy("other").agg(
                *named_columns(home="min(struct(-weight, node)).node")
            )
        )
        community_edges = stage(
            _contract_graph(edges.join(best_neighbors, "other"), "node", "home")
        )

        merge_history = []
        while True:
            merges = stage(_select_merges(community_edges, total_weight))
            if (merges.selectExpr("sum(gain)").first()[0] or 0) <= min_gain:
                break
            merge_history.append(merges.drop("gain"))
            community_edges = stage(
                _contract_graph(
                    remap_values(community_edges, merge_history[-1], "a", "b"), "a", "b"
                )
            )

        assignments = edges.selectExpr("node", "node AS place").distinct()
        for merges in merge_history:
            assignments = remap_values(assignments, merges, "place")
        assignments = stage(assignments)
        labels = assignments.groupBy("place").agg(*named_columns(community="min(node)"))
        left = lookup_join(assignments, labels, "place").selectExpr(
            "true AS is_left", "node", "community"
        )
        right = best_neighbors.toDF("other", "node").join(left, "node")
        members = materialize(
            left.union(right.selectExpr("false", "other", "community"))
        )
        modularity = _volumes(community_edges, total_weight).selectExpr(
            "sum(inside - volume * volume)"
        )
        return CommunityResult(members, modularity.first()[0] or 0.0)
