"""Find item pairs linked in both of two relations without enumerating all pairs in either."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join
from veedor.operators.staging import materialize

# Target number of output rows per salt bucket in a fan-out join.
ROWS_PER_SALT = 10_000


def _salted_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join with salting to handle output skew, which adaptive query execution cannot detect.

    On both sides, ``parts`` holds the key's number of salt buckets. Each ``left`` row is hashed to
    one bucket and each ``right`` row is replicated to all. The partition count is explicit so that
    Spark does not coalesce the small input partitions.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = left.selectExpr("* EXCEPT (parts)", "pmod(xxhash64(*), parts) AS part")
    replicated = right.selectExpr(
        "* EXCEPT (parts)", "explode(sequence(0L, parts - 1)) AS part"
    )
    keys = [*keys, "part"]
    return (
        salted.repartition(num_partitions, *keys)
        .join(replicated.repartition(num_partitions, *keys), keys)
        .drop("part")
    )


def link_combinations(links: DataFrame) -> DataFrame:
    """Cross join each item's first and second links; ``combinations`` gives the rows per item."""
    num_buckets_expr = f"least(ceil(combinations / {ROWS_PER_SALT}), firsts) AS parts"
    first_links = links.filter("is_first").selectExpr(
        "item", "link AS first_link", num_buckets_expr
    )
    second_links = links.filter("NOT is_first").selectExpr(
        "item", "link AS second_link", num_buckets_expr
    )
    return _salted_join(first_links, second_links, ["item"])


def _pairs_by_combination(links: DataFrame) -> DataFrame:
    """Self-join items on (first link, second link), so every matched pair is a valid result."""
    combinations = link_combinations(links)
    return (
        combinations.withColumnRenamed("item", "a")
        .join(
            combinations.withColumnRenamed("item", "b"), ["first_link", "second_link"]
        )
        .filter("a < b")
        .selectExpr(
            "a",
            "b",
            "stack(2, true, first_link, false, second_link) AS (is_first, link)",
        )
    )


def _pairs_by_neighbours(high_degree_links: DataFrame, links: DataFrame) -> DataFrame:
    """Enumerate the neighbours of high-degree items and keep those linked in both relations."""
    join_keys = ["is_first", "link"]
    num_buckets_expr = f"ceil(size / sqrt({ROWS_PER_SALT})) AS parts"
    high_degree_df = high_degree_links.selectExpr(
        "item AS busy_item", *join_keys, num_buckets_expr
    )
    candidates = (
        _salted_join(
            links.selectExpr("item", *join_keys, num_buckets_expr),
            high_degree_df,
            join_keys,
        )
        .filter("item <> busy_item")
        .selectExpr(
            "least(item, busy_item) a",
            "greatest(item, busy_item) b",
            "is_first",
            "link",
        )
    )
    pair_flags = candidates.groupBy("a", "b").agg(
        *named_columns(in_both="min(is_first) < max(is_first)")
    )
    return lookup_join(candidates, pair_flags.filter("in_both"), ["a", "b"], "semi")


def doubly_linked_pairs(first_links: DataFrame, second_links: DataFrame) -> DataFrame:
    """Return all shared links of item pairs ``a`` < ``b`` that share a link in both relations.

    Both inputs contain distinct (item, link) rows. The result has ``a``, ``b``, ``is_first`` and
    ``link``. Each item uses the cheaper of two exact strategies: cross joining its own links, which
    suits members of one very large link, or enumerating its neighbours, which suits high-degree
    items.
    """
    links = (
        first_links.toDF("item", "link")
        .selectExpr("*", "true AS is_first")
        .union(second_links.selectExpr("*", "false"))
    )
    sizes = (
        links.groupBy("is_first", "link")
        .agg(*named_columns(size="count(*)"))
        .filter("size > 1")
    )
    shared_links = materialize(lookup_join(links, sizes, ["is_first", "link"], "inner"))
    item_costs = (
        shared_links.groupBy("item")
        .agg(
            *named_columns(
                firsts="count_if(is_first)",
                combinations="double(count_if(is_first)) * count_if(NOT is_first)",
                neighbours="sum(size)",
            )
        )
        .filter("combinations > 0")
        .selectExpr("*", "neighbours < combinations AS is_busy")
    )
    classified = materialize(lookup_join(shared_links, item_costs, "item", "inner"))
    low_degree = classified.filter("NOT is_busy")
    high_degree = classified.filter("is_busy")
    return (
        _pairs_by_combination(low_degree)
        .union(_pairs_by_neighbours(high_degree, classified))
        .distinct()
    )


def find_shared_links(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return one (``a``, ``b``, ``link``) row per link shared by each given pair of distinct items.

    ``links`` contains distinct (item, link) rows. Only the links of each pair's lower-degree item
    are checked, which avoids join fan-out on high-degree items.
    """
    links = links.toDF("item", "link")
    degrees = links.groupBy("item").count()
    pair_degrees = pairs.toDF("a", "b").filter("a <> b")
    for side in ("a", "b"):
        pair_degrees = lookup_join(
            pair_degrees, degrees.toDF(side, f"of_{side}"), side, "inner"
        )
    oriented_pairs = pair_degrees.select(
        "a",
        "b",
        *named_columns(item="IF(of_a < of_b, a, b)", mate="IF(of_a < of_b, b, a)"),
    )
    candidates = lookup_join(links, oriented_pairs, "item", "inner")
    shared_links = candidates.join(links.toDF("mate", "link"), ["mate", "link"], "semi")
    return shared_links.select("a", "b", "link")
