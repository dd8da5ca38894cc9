"""Ranks, running totals and exact percentiles that never sort a whole group in one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from veedor.functions.expressions import named_columns
from veedor.operators.joins import lookup_join
from veedor.operators.staging import materialize

# Up to this many rows per group, Spark applies the limit map-side, before the shuffle.
_MAP_SIDE_LIMIT = 1000

# Larger limits are applied in stages, with this many salt buckets per group in each stage.
_SALT_BUCKETS_PER_STAGE = (512, 8)

# Values are binned into bands about 0.4 percent wide; the full double range needs under 400,000.
_BANDS_PER_LOG_UNIT = 256


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the SQL window clause for the given partition keys, ordering and frame."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def trailing_months(keys: Sequence[str], month_col: str, num_months: int) -> str:
    """Build a trailing window of ``num_months`` calendar months, counting current and empty ones."""
    frame = f"RANGE BETWEEN {num_months - 1} PRECEDING AND CURRENT ROW"
    return over(keys, f"year({month_col}) * 12 + month({month_col})", frame)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    For a large ``limit``, each group is first salted into buckets that keep their own top rows,
    which bounds the input of the task that ranks the group.
    """

    def take_top_n(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        ranked_df = df.withColumn(
            rank_col, expr(f"row_number() {over(partition_keys, order_by)}")
        )
        return ranked_df.filter(f"{rank_col} <= {limit}")

    if limit > _MAP_SIDE_LIMIT:
        salt = f"xxhash64({', '.join(rows.columns)})"
        for num_buckets in _SALT_BUCKETS_PER_STAGE:
            rows = take_top_n(rows, [*keys, f"pmod({salt}, {num_buckets})"])
    return take_top_n(rows, keys)


def greatest_row(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the maximum row per group, ordered by the ``by`` expressions; nulls sort lowest.

    Unlike a window, this partially aggregates hot keys before the shuffle wherever it appears in
    the query plan. The remaining columns break ties, so the result is deterministic.
    """
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    max_row_expr = (
        f"max(struct(struct({', '.join(by)}), struct({value_cols}) AS rest)).rest"
    )
    max_rows = rows.groupBy(*keys).agg(*named_columns(rest=max_row_expr))
    return max_rows.select(*keys, "rest.*").selectExpr(*rows.columns)


def assign_range_blocks(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition ID as ``block``.

    One window can then run within blocks and a second across them. Range boundaries are sampled,
    so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def rank_descending(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add each row's descending rank within its group; ties share a rank and leave a gap.

    The rank is null where the first ``by`` column is null. Only distinct values are sorted,
    which suits scores and counts. ``rows`` is read twice.
    """
    tie_counts = rows.groupBy(*keys, *by).agg(*named_columns(tied="count(*)"))
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in by)
    rank_expr = f"CAST(sum(tied) {over(keys, order_by)} - tied + 1 AS INT)"
    ranks = tie_counts.select(
        *keys,
        *by,
        *named_columns(**{rank_col: f"IF({by[0]} IS NULL, NULL, {rank_expr})"}),
    )
    return lookup_join(rows, ranks, [*keys, *by], null_safe=True)


def cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str, **count_exprs: str
) -> DataFrame:
    """Compute the cumulative distribution of a numeric column within each group.

    Returns one row per group and distinct non-null value. Each aggregate ``name`` in
    ``count_exprs`` produces ``name`` for that value, ``name_through`` for the inclusive running
    total and ``name_total`` for the group. Running totals are computed within narrow bands and then
    across bands, so sorting a large group is distributed over many tasks.
    """
    band_expr = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT})"
    )
    band_keys = [*keys, "band"]
    grouped = rows.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col)
    histogram = materialize(grouped.agg(*named_columns(**count_exprs, band=band_expr)))
    offsets, running_totals = {}, {}
    for name in count_exprs:
        offsets[f"{name}_before"] = (
            f"sum(sum({name})) {over(keys, 'band')} - sum({name})"
        )
        offsets[f"{name}_total"] = f"sum(sum({name})) {over(keys)}"
        running_totals[f"{name}_through"] = f"{name}_before + {name}_in_band"
    band_sums = {
        f"{name}_in_band": f"sum({name}) {over(band_keys, value_col)}"
        for name in count_exprs
    }
    joined_df = lookup_join(
        histogram.select("*", *named_columns(**band_sums)),
        histogram.groupBy(*band_keys).agg(*named_columns(**offsets)),
        band_keys,
        null_safe=True,
    )
    total_cols = [f"{name}_total" for name in count_exprs]
    return joined_df.select(
        *keys, value_col, *count_exprs, *named_columns(**running_totals), *total_cols
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_expr: str, **quantiles: float
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of an expression per group, ignoring nulls.

    Returns the keys, the value count ``n`` and one column per quantile. Unlike Spark's built-in
    ``percentile``, this does not hold all of a group's distinct values in one task's memory.
    """
    values_df = rows.select(
        *keys, *named_columns(observed=f"CAST({value_expr} AS DOUBLE)")
    )
    distribution = cumulative_counts(values_df, keys, "observed", n="count(*)")
    percentiles = {}
    for name, quantile in quantiles.items():
        position = f"({Decimal(str(quantile))} * (n_total - 1))"
        lower = f"min(IF(n_through > floor{position}, observed, NULL))"
        upper = f"min(IF(n_through > ceil{position}, observed, NULL))"
        percentiles[name] = (
            f"{lower} + ({upper} - {lower}) * max(CAST({position} % 1 AS DOUBLE))"
        )
    return distribution.groupBy(*keys).agg(
        *named_columns(n="max(n_total)", **percentiles)
    )
