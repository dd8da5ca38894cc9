"""Joins between detail rows and per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from veedor.functions.expressions import named_columns
from veedor.operators.rows import union_all
from veedor.session import broadcast_budget

# Per-row memory overhead of a broadcast table, in bytes.
_ROW_OVERHEAD = 64


def broadcast_if_fits(df: DataFrame, row_size_expr: str) -> DataFrame:
    """Hint a materialized table for a broadcast join if it fits in memory, else a sort-merge join.

    Spark considers only the small side of a join, but when the other side has wide rows, it pays to
    broadcast far above the default threshold. ``row_size_expr`` gives a row's data size in bytes.
    """
    (size_bytes,) = df.selectExpr(
        f"nvl(sum({row_size_expr}), 0) + count(*) * {_ROW_OVERHEAD}"
    ).first()
    return df.hint(
        "broadcast" if size_bytes <= broadcast_budget(df.sparkSession) else "merge"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join rows to a lookup table using a plan that supports skew join optimisation.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle. A lookup table aggregated on the join key does not, so it is rebalanced first. That
    shuffle is small and provides size statistics, so Spark broadcasts the table only if it fits.
    With ``null_safe``, null keys match each other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"summary_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    rebalanced_df = lookup_df.withColumnsRenamed(key_aliases).hint("rebalance")
    return rows.join(rebalanced_df, expr(condition), how).drop(*key_aliases.values())


def mark_present(rows: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that is true where a ``lookup_df`` row matches on all its columns.

    ``lookup_df`` is never broadcast. Spark estimates a key column's size as its share of a wide,
    compressed table, and would otherwise load millions of keys into every task.
    """
    distinct_keys = lookup_df.distinct().withColumn(flag_col, lit(True))
    joined_df = lookup_join(rows, distinct_keys.hint("merge"), lookup_df.columns)
    return joined_df.withColumn(flag_col, expr(f"{flag_col} IS NOT NULL"))


def remap_values(rows: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace values in ``columns`` using an (old, new) ``mapping``; keep unmapped values."""
    labels = mapping.toDF("old_label", "label")
    for column in columns:
        joined_df = rows.join(labels, expr(f"{column} = old_label"), "left")
        rows = joined_df.withColumn(column, coalesce("label", column)).drop(
            "old_label", "label"
        )
    return rows


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that are each unique by key, in one shuffle; null keys match."""
    union_df = union_all(dfs)
    agg_exprs = {name: f"max({name})" for name in union_df.columns if name not in keys}
    return union_df.groupBy(*keys).agg(*named_columns(**agg_exprs))
