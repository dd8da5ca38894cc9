"""Skew-aware execution of multiple aggregations that share a grouping key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# A key is hot (too large for one task) if it exceeds both this share of rows and this row count.
HOT_KEY_SHARE = 0.002
DOMINANT_ROWS = 100_000


def _find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that are too large for one task, at most ``1 / HOT_KEY_SHARE`` of them."""
    (candidates,) = df.freqItems([key], HOT_KEY_SHARE).first()
    counts = df.filter(col(key).isin(candidates)).groupBy(key).count()
    return [
        row[key]
        for row in counts.filter(f"count > {DOMINANT_ROWS}").take(len(candidates))
    ]


def aggregate_per_key(
    materialized_df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate`` to rows with a non-null ``key``; all its groupings must include that key.

    When most keys have a few rows spread across partitions, each aggregation would reshuffle nearly
    all rows, so they are repartitioned by key once. Only hot keys use map-side partial aggregation.
    """
    keyed_df = materialized_df.filter(col(key).isNotNull())
    hot_keys = _find_hot_keys(keyed_df, key)
    is_hot_key = col(key).isin(hot_keys)
    # ``inline`` blocks column pruning, so all aggregations reuse the same shuffle.
    values_expr = f"inline(array(struct(* EXCEPT ({key}))))"
    summary = aggregate(
        keyed_df.filter(~is_hot_key).repartition(key).selectExpr(key, values_expr)
    )
    return (
        summary.union(aggregate(keyed_df.filter(is_hot_key))) if hot_keys else summary
    )
