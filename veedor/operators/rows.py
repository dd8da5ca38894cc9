"""Projection, union and deduplication of rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal


def derive(rows: DataFrame, *kept: str, **derived: str) -> DataFrame:
    """Select columns and SQL expressions, evaluating each expression once per row.

    After a plain ``select``, Spark copies an expression into every filter and join condition that
    references it, which multiplies the cost of parsing text. ``inline`` blocks this pushdown.
    It also keeps the upstream plan identical for all consumers, so they share one scan and shuffle.
    Apply filters on input columns before this call so they are pushed down to the scan.
    """
    aliased = [f"{expression} AS `{name}`" for name, expression in derived.items()]
    return rows.selectExpr(*kept, *aliased).selectExpr("inline(array(struct(*)))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_expr(expressions: Mapping[str, str], label_col: str, value_col: str) -> str:
    """Build a SQL generator that emits each key and expression as a (label, value) row."""
    entries = ", ".join(
        f"struct({literal(key)} AS {label_col}, {expression} AS {value_col})"
        for key, expression in expressions.items()
    )
    return f"inline(array({entries}))"


def fingerprint(columns: Sequence[str]) -> dict[str, str]:
    """Return two hash expressions that together form a 128-bit fingerprint of ``columns``.

    Spark's hash skips nulls. Hashing a null indicator after each column preserves value positions,
    so that (null, 'a') differs from ('a', null).
    """
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return {
        f"fingerprint_{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)
    }


def distinct_by_content(
    rows: DataFrame, content_cols: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Deduplicate rows on ``content_cols`` and return the ``kept`` columns.

    Only the output columns and a fingerprint are shuffled, not unused long text columns.
    Duplicates are removed map-side before the shuffle, and distinct rows are distributed evenly
    regardless of key skew.
    """
    hashes = fingerprint(content_cols)
    hashed_df = rows.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in hashes.items())
    )
    # Streaming stores the whole deduplication key as state; batch is faster grouping on all columns.
    return hashed_df.dropDuplicates(list(hashes) if rows.isStreaming else None).drop(
        *hashes
    )
