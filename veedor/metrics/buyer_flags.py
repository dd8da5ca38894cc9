"""Compute red flags per buyer and year by evaluating indicators against a thresholds file."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.metrics.indicators import KEYS, OPACITY_COMPONENTS
from veedor.metrics.thresholds import Thresholds
from veedor.operators.rows import unpivot_expr

# Maps each flag to the indicator columns published with it, in output column order.
EVIDENCE_COLUMNS = {
    "rf01_flag": ("rf01_n_competitivos", "rf01_n_single_bid", "rf01_share"),
    "rf02_flag": (
        "rf02_pct_directa_n",
        "rf02_pct_directa_valor",
        "rf02_pct_directa_n_estricta",
        "rf02_pct_directa_valor_estricta",
    ),
    "rf06_flag": ("rf06_hhi", "rf06_n_contratistas"),
    "rf08_flag": ("rf08_pct_diciembre",),
    "rf08_flag_preelectoral": ("rf08_ratio_preelectoral",),
    "rf19_no_evaluable": (*OPACITY_COMPONENTS, "rf19_score"),
}
FLAGS = tuple(EVIDENCE_COLUMNS)
ACTIVITY = ("n_contratos", "valor_total_sano")

# Flags whose cutoff depends on the buyer's administrative level, mapped to their threshold names.
_PEER_CUTOFFS = {
    "rf01_flag": "rf01_share_outlier",
    "rf02_flag": "rf02_pct_directa_valor_outlier",
    "rf08_flag": "rf08_pct_diciembre_p90",
    "rf08_flag_preelectoral": "rf08_preelectoral_p90",
}


def _flag_expressions(thresholds: Thresholds) -> dict[str, str]:
    number = thresholds.number
    exceeds = thresholds.exceeds
    has_min_tenders = f"rf01_n_competitivos >= {number('rf01_min_procesos')}"
    is_hhi_eligible = (
        f"n_contratos >= {number('rf06_min_contratos')}"
        f" AND rf06_n_contratistas >= {number('rf06_min_contratistas')}"
    )
    return {
        "rf01_flag": f"IF({has_min_tenders}, {exceeds('rf01_share', 'rf01_flag_cutoff')}, NULL)",
        "rf02_flag": exceeds("rf02_pct_directa_valor", "rf02_flag_cutoff"),
        "rf06_flag": f"IF({is_hhi_eligible}, {exceeds('rf06_hhi', number('rf06_hhi_alto'))}, NULL)",
        "rf08_flag": exceeds("rf08_pct_diciembre", "rf08_flag_cutoff"),
        "rf08_flag_preelectoral": exceeds(
            "rf08_ratio_preelectoral", "rf08_flag_preelectoral_cutoff"
        ),
        "rf19_no_evaluable": f"{exceeds('rf19_score', number('rf19_no_evaluable'))} IS TRUE",
    }


def with_flags(indicators: DataFrame, thresholds: Thresholds, *flags: str) -> DataFrame:
    """Add the given flag columns (all by default). Peer-group flags require the ``orden`` column."""
    flag_exprs = {
        flag: expr
        for flag, expr in _flag_expressions(thresholds).items()
        if flag in (flags or FLAGS)
    }
    cutoffs = {
        f"{flag}_cutoff": _PEER_CUTOFFS[flag]
        for flag in flag_exprs
        if flag in _PEER_CUTOFFS
    }
    with_cutoffs = (
        thresholds.attach(indicators, "orden", **cutoffs) if cutoffs else indicators
    )
    return with_cutoffs.select("*", *named_columns(**flag_exprs)).drop(*cutoffs)


def select_flag(
    indicators: DataFrame, thresholds: Thresholds, flag: str, *extra_columns: str
) -> DataFrame:
    """Select the buyer-year keys, ``extra_columns``, the flag's evidence columns and the flag."""
    return with_flags(indicators, thresholds, flag).select(
        *KEYS, *extra_columns, *EVIDENCE_COLUMNS[flag], flag
    )


def buyer_year_metrics(indicators: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build the buyer-year metrics table, with each flag following its evidence columns."""
    return with_flags(indicators, thresholds).selectExpr(
        *KEYS,
        "nombre_canonico AS nombre_entidad",
        "departamento",
        "orden",
        *ACTIVITY,
        *(column for flag in FLAGS for column in (*EVIDENCE_COLUMNS[flag], flag)),
    )


def flag_changes(
    indicators: DataFrame, before: Thresholds, after: Thresholds
) -> DataFrame:
    """Return one row per buyer, year and flag whose value differs between two thresholds files."""
    with_previous_flags = with_flags(indicators, before).withColumnsRenamed(
        {flag: f"{flag}_before" for flag in FLAGS}
    )
    flag_pairs = {
        flag: f"struct({flag}_before AS antes, {flag} AS despues)" for flag in FLAGS
    }
    return (
        with_flags(with_previous_flags, after)
        .selectExpr(*KEYS, unpivot_expr(flag_pairs, "bandera", "verdict"))
        .select(*KEYS, "bandera", "verdict.*")
        .filter("antes IS DISTINCT FROM despues")
    )
