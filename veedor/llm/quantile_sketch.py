"""Mergeable quantile sketches of non-negative values, as tables (DDSketch; Masson et al. 2019).

A sketch counts values in buckets of geometrically increasing width, stored as rows of ``bucket``
and ``n``. Sketches merge by summing counts, so the result is independent of the order in which
tasks, groups or days are merged. Quantile estimates have a relative error of at most ``ACCURACY``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.operators.ordering import over

ACCURACY = 0.005
_GAMMA = (1 + ACCURACY) / (1 - ACCURACY)

# Values below 1e-9 are treated as 0, so values up to 1e9 need about 4,000 buckets.
_ZERO_BUCKET = math.floor(math.log(1e-9, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from the non-null values of ``value_col``."""
    bucket_expr = f"greatest(ceil(log({literal(_GAMMA)}, {value_col})), {_ZERO_BUCKET})"
    bucketed_df = df.filter(f"{value_col} IS NOT NULL").select(
        *keys, *named_columns(bucket=bucket_expr)
    )
    return bucketed_df.groupBy(*keys, "bucket").agg(*named_columns(n="count(*)"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches grouped by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(*named_columns(n="sum(n)"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's value count ``n`` and one quantile column per named probability."""
    bucket_estimate = f"2 * pow({literal(_GAMMA)}, bucket) / {literal(_GAMMA + 1)}"
    cumulative_df = sketches.select(
        *keys,
        *named_columns(
            estimate=f"IF(bucket = {_ZERO_BUCKET}, 0D, {bucket_estimate})",
            through=f"sum(n) {over(keys, 'bucket')}",
            total=f"sum(n) {over(keys)}",
        ),
    )
    quantile_exprs = {
        name: f"min(IF(through > {literal(probability)} * (total - 1), estimate, NULL))"
        for name, probability in probabilities.items()
    }
    return cumulative_df.groupBy(*keys).agg(
        *named_columns(n="max(total)", **quantile_exprs)
    )
