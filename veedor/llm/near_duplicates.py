"""Group near-duplicate documents using bottom-k sketches of their shingles.

1. Documents with identical shingle sets are collapsed into one node.
2. An inverted index is built over the sketch values. Prefix filtering indexes each node under just
   enough of its rarest values that any two similar nodes share a posting list, which keeps
   boilerplate out of the index.
3. Each node is compared with the most central node of its posting lists. A comparison first
   estimates the similarity from the sketch of the union, then verifies it on the full sets.
4. Posting lists whose nodes are all connected are dropped. The nodes of the remaining lists are
   re-indexed by their full sets, which prunes most pairs without false negatives, and are compared
   across groups until every list is resolved.

A group of near duplicates therefore costs about one comparison per member regardless of its size,
and neither posting list length nor the number of candidates per node is capped.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from veedor.functions.expressions import literal, named_columns
from veedor.llm.frames import ROW_KEY, TEXT_BYTES, Stage, select_with_row_key, workspace
from veedor.llm.shingles import estimated_similarity, lowest_estimate, compute_shingles
from veedor.operators.components import connected_components
from veedor.operators.joins import lookup_join, remap_values
from veedor.operators.ordering import over
from veedor.operators.staging import materialize

# Initial comparisons per node for an unresolved posting list, and the growth factor per pass.
_COMPARISON_BUDGET = 8

# Number of salted join keys over which a group's members in one posting list are spread.
_NUM_SALTS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Sketches of ``sketch_size`` values miss a match with probability at most ``miss_chance``, and
    introduce no false positives.
    """

    threshold: float = 0.75
    width: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        if not self.lowest_estimate:
            raise ValueError(
                "the sketches are too small for this threshold and chance of a miss"
            )

    @property
    def lowest_estimate(self) -> float:
        return lowest_estimate(self.threshold, self.sketch_size, self.miss_chance)

    def reached(self, overlap: str, total: str) -> str:
        """Build a SQL predicate for ``overlap / total >= threshold`` using integer arithmetic."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return f"{denominator}BD * ({overlap}) >= {numerator}BD * ({total})"


def _build_prefix_index(nodes: DataFrame, min_overlap: float) -> DataFrame:
    """Index each ``node`` under the values that could be its first match with a similar node.

    All nodes sort their values in the same order, rarest first. If two nodes share a fraction
    ``min_overlap`` of their values, at least that fraction is ``remaining`` at their first shared
    value. Values unique to one node are not indexed, and ``common`` is the fraction of a node's
    values that also occur in other nodes.
    """
    entries = nodes.selectExpr(
        "node", "size", "size(values) AS held", "explode(values) AS value"
    )
    frequencies = (
        entries.groupBy("value")
        .agg(*named_columns(length="count(*)"))
        .filter("length > 1")
    )
    ranked = lookup_join(entries, frequencies, "value", "inner").select(
        "*",
        *named_columns(
            remaining=f"row_number() {over(['node'], 'length DESC, value DESC')}",
            common=f"count(*) {over(['node'])} / held",
        ),
    )
    return ranked.filter(f"remaining >= floor({literal(min_overlap)} * held)").drop(
        "length", "held"
    )


def _leader_candidate_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each node with the posting list leader that has the lowest fraction of unique values."""
    ranked = postings.select(
        "*", *named_columns(own="struct(-common AS rarity, size, node)")
    )
    leaders = ranked.groupBy("value").agg(*named_columns(leader="min(own)"))
    size_filter = config.reached(
        "least(size, leader.size)", "greatest(size, leader.size)"
    )
    candidates = lookup_join(ranked, leaders, "value", "inner").filter(
        f"leader.node <> node AND {size_filter}"
    )
    return candidates.groupBy(*named_columns(a="node")).agg(
        *named_columns(b="min(leader).node")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the similar pairs ``a``, ``b``, joining full sets only if the sketch estimate passes."""

    def join_shingles(df: DataFrame, values_expr: str) -> DataFrame:
        for side in "ab":
            df = df.join(
                shingle_sets.select(
                    *named_columns(**{side: "node", f"of_{side}": values_expr})
                ),
                side,
            )
        return df

    estimate = estimated_similarity("of_a", "of_b", config.sketch_size)
    with_sketches = join_shingles(pairs, f"slice(values, 1, {config.sketch_size})")
    candidates = with_sketches.filter(
        f"{estimate} >= {literal(config.lowest_estimate)}"
    ).select("a", "b")
    overlap = "size(array_intersect(of_a, of_b))"
    is_similar = config.reached(overlap, f"size(of_a) + size(of_b) - {overlap}")
    return join_shingles(candidates, "values").filter(is_similar).select("a", "b")


def _assign_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Set ``home`` to each node's group in ``groups``, defaulting to the node itself."""
    return remap_values(df.withColumn("home", col("node")), groups, "home")


def _unresolved_nodes(postings: DataFrame) -> DataFrame:
    """Return the nodes of the posting lists that span more than one group."""
    unresolved = (
        postings.groupBy("value")
        .agg(*named_columns(mixed="min(home) < max(home)"))
        .filter("mixed")
    )
    return (
        lookup_join(postings, unresolved, "value", "left_semi")
        .select("node")
        .distinct()
    )


def _with_pivots(postings: DataFrame, budget: int) -> DataFrame:
    """Return the entries of unresolved lists, flagging those to compare in this pass as ``pivot``.

    An entry's ``reach`` is the largest set size it can match if this is the first shared value
    (Xiao et al. 2008). In any such pair the smaller set has ``size <= reach``, so only those
    entries need to be pivots. Each list samples as many pivots as ``budget`` comparisons per entry
    allow, and is ``finished`` if that covers all eligible entries.
    """
    group_stats = postings.groupBy("value", "home").agg(
        *named_columns(
            n="count(*)",
            able="count_if(size <= reach)",
            size="min(size)",
            reach="max(reach)",
        )
    )
    pair_count_expr = "sum(DOUBLE(able)) * sum(n) - sum(DOUBLE(able) * n)"
    agg_cols = named_columns(
        open="count(*) > 1 AND sum(able) > 0",
        rate=f"{budget}D * sum(n) / greatest({pair_count_expr}, 1)",
        smallest="min(size)",
        farthest="max(reach)",
    )
    unresolved = group_stats.groupBy("value").agg(*agg_cols).filter("open")
    entries = lookup_join(postings, unresolved, "value", "inner")
    sample_expr = f"shiftrightunsigned(xxhash64(node, {budget}D), 11) / {2**53}"
    return entries.filter("size <= farthest AND smallest <= reach").select(
        *postings.columns,
        *named_columns(
            pivot=f"size <= reach AND {sample_expr} < rate", finished="rate >= 1"
        ),
    )


def _cross_group_pairs(postings: DataFrame) -> DataFrame:
    """Pair each pivot with the candidates from other groups in its posting lists.

    Pivots are joined to groups before members, so pairs within a group are never generated.
    """
    members = postings.select(
        "*", *named_columns(salt=f"pmod(xxhash64(node), {_NUM_SALTS})")
    )
    bucket_keys = ["value", "home", "salt"]
    buckets = members.groupBy(*bucket_keys).agg(
        *named_columns(size="min(size)", reach="max(reach)")
    )
    pivot_aliases = {
        f"pivot_{name}": name for name in ("node", "home", "size", "reach")
    }
    pivots = postings.filter("pivot").select("value", *named_columns(**pivot_aliases))
    size_filter = "size <= pivot_reach AND pivot_size <= reach"
    matched = lookup_join(pivots, buckets, "value", "inner").filter(
        f"home <> pivot_home AND {size_filter}"
    )
    pairs = matched.drop("size", "reach").join(members, bucket_keys).filter(size_filter)
    pair_cols = named_columns(
        a="least(node, pivot_node)", b="greatest(node, pivot_node)"
    )
    return pairs.select(*pair_cols).distinct()


def _components(
    shingle_sets: DataFrame, postings: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that is similar to another."""
    edges = groups = stage(
        _verify_pairs(_leader_candidate_pairs(postings, config), shingle_sets, config)
    )
    unresolved = stage(
        shingle_sets.join(
            _unresolved_nodes(_assign_groups(postings, groups)), "node", "left_semi"
        )
    )
    reach_expr = (
        f"floor(remaining * {literal(1 + 1 / config.threshold)} + 1e-6) - size AS reach"
    )
    postings = stage(
        _build_prefix_index(unresolved, config.threshold).selectExpr(
            "value", "node", "size", reach_expr
        )
    )
    budget = _COMPARISON_BUDGET
    needs_components = True
    while not postings.isEmpty():
        flagged = stage(_with_pivots(_assign_groups(postings, groups), budget))
        if flagged.isEmpty():
            break
        new_edges = stage(
            _verify_pairs(_cross_group_pairs(flagged), unresolved, config)
        )
        if not new_edges.isEmpty():
            edges = groups = connected_components(edges.union(new_edges)).select(
                "node", "component"
            )
            needs_components = False
        postings = flagged.filter("NOT pivot AND NOT finished").select(
            *postings.columns
        )
        budget *= _COMPARISON_BUDGET
    return (
        connected_components(edges).select("node", "component")
        if needs_components
        else groups
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, its ``n_shingles``, and the key of the ``first`` row in its group."""
    texts = select_with_row_key(docs, content=TEXT_BYTES)
    sort_key = f"struct(doc_id IS NULL AS unnamed, {', '.join(ROW_KEY)})"
    with workspace(docs.sparkSession) as stage:
        sketches = stage(compute_shingles(texts, config.width, keep=config.sketch_size))
        agg_cols = named_columns(
            first=f"min({sort_key})", size="min(size)", values="any_value(values)"
        )
        deduplicated = sketches.filter("size > 0").groupBy("digest").agg(*agg_cols)
        nodes = stage(
            deduplicated.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        postings = stage(_build_prefix_index(nodes, config.lowest_estimate))
        indexed_nodes = nodes.join(
            postings.select("node").distinct(), "node", "left_semi"
        )
        indexed_keys = indexed_nodes.select(
            "node", *(f"first.{name}" for name in ROW_KEY)
        )
        node_texts = _first_row_per_key(texts, indexed_keys).select("node", "content")
        shingle_sets = stage(compute_shingles(node_texts, config.width).drop("digest"))

        members = nodes.drop("values").join(
            _components(shingle_sets, postings, config, stage), "node"
        )
        representatives = members.groupBy("component").agg(
            *named_columns(earliest="min(first)")
        )
        linked = lookup_join(members, representatives, "component").select(
            "digest", "earliest"
        )
        digest_groups = nodes.join(linked, "digest", "left").select(
            "digest", "first", "earliest"
        )
        assignments = lookup_join(sketches, digest_groups, "digest").select(
            *ROW_KEY,
            *named_columns(
                n_shingles="size", first=f"coalesce(earliest, first, {sort_key})"
            ),
        )
        return materialize(assignments)


def _first_row_per_key(
    df: DataFrame, keys_df: DataFrame, order_by: str = "doc_id"
) -> DataFrame:
    """Return the first row for each row key in ``keys_df``.

    Unlike the id, its hash is never null, so the window and the join can share one shuffle.
    """
    join_keys = ["id_hash", "text_hash"]
    df, keys_df = (
        side.withColumn("id_hash", xxhash64("doc_id")) for side in (df, keys_df)
    )
    first_rows = df.selectExpr(
        "*", f"row_number() {over(join_keys, order_by)} AS turn"
    ).filter("turn = 1")
    return first_rows.join(keys_df.drop("doc_id"), join_keys)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Words are split on ASCII whitespace, with A-Z lower-cased. A text with
    no words, such as a null one, matches nothing. Null ids sort last.
    """
    group_cols = named_columns(
        component_id="first.doc_id", kept="doc_id <=> first.doc_id"
    )
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", *group_cols
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, breaking ties by row hash."""
    is_first = " AND ".join(f"{name} <=> first.{name}" for name in ROW_KEY)
    representative_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter(is_first)
        .select(*ROW_KEY)
        .distinct()
    )
    keyed_rows = select_with_row_key(
        docs, row="struct(*)", draw="xxhash64(CAST(struct(*) AS STRING))"
    )
    return _first_row_per_key(keyed_rows, representative_keys, "draw").select("row.*")
