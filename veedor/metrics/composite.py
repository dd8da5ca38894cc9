"""Combine red flags into a composite risk score and rank buyers by it."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.metrics.indicators import KEYS
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import rank_descending

SCORED_FLAGS = (
    "rf01_flag",
    "rf02_flag",
    "rf05_flag",
    "rf06_flag",
    "rf08_flag",
    "rf08_flag_preelectoral",
)


def risk_scores(buyer_years: DataFrame, supplier_shares: DataFrame) -> DataFrame:
    """Score each buyer-year by the fraction of its non-null flags that are true.

    Buyers flagged as opaque get a null score so that missing data is not mistaken for low risk.
    """
    dominance_flags = supplier_shares.groupBy(
        "nit_entidad", *named_columns(anio="year(mes)")
    ).agg(*named_columns(rf05_flag="bool_or(rf05_flag)"))
    return lookup_join(buyer_years, dominance_flags, KEYS).select(
        *KEYS,
        *named_columns(
            n_evaluadas=" + ".join(f"nvl2({flag}, 1, 0)" for flag in SCORED_FLAGS),
            n_activas=" + ".join(f"IF({flag}, 1, 0)" for flag in SCORED_FLAGS),
            evaluable="NOT rf19_no_evaluable AND n_evaluadas > 0",
            score="IF(evaluable, try_divide(n_activas, n_evaluadas), NULL)",
        ),
    )


def risk_ranking(scores: DataFrame) -> DataFrame:
    """Rank evaluable buyers within each year by score, then by number of triggered flags."""
    return rank_descending(scores, ["anio"], ["score", "n_activas"], "puesto")
