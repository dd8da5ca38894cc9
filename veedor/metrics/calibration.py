"""Derive cutoffs from the distributions of the same indicators that the build uses for flags."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns
from veedor.metrics.contract_flags import EXTENSION
from veedor.metrics.indicators import BASELINE_MONTHS, PRE_BAN_MONTHS
from veedor.metrics.tender_flags import DAYS_TO_AWARD, PEER_GROUP
from veedor.metrics.thresholds import ROW_SCHEMA, Thresholds
from veedor.operators.ordering import exact_percentiles
from veedor.operators.rows import unpivot_expr
from veedor.sources.literals import create_local_dataframe
from veedor.sources.store import Store

CUTOFFS = "calibration/cortes"

# Clean-layer columns required to compute the row-level cutoffs.
TENDER_INPUTS = (
    "modalidad_de_contratacion",
    "fecha_de_publicacion",
    "fecha_adjudicacion",
)
CONTRACT_INPUTS = (
    "nit_entidad",
    "tipo_de_contrato",
    "fecha_de_inicio",
    "fecha_de_fin",
    "dias_adicionados",
)

# Thresholds that come from law and published practice, not from the data.
NORMATIVE = {
    "rf05_share_outlier": 0.4,
    "rf06_hhi_alto": 0.25,
    "rf06_min_contratos": 10,
    "rf06_min_contratistas": 3,
    "rf11_min_pct": 0.5,
}

# Calibrated cutoffs often equal a data value; differences this small are floating-point error.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Floors:
    """Minimum number of values per peer group, and of tenders or contracts per buyer-year."""

    group: int = 200
    tenders: int = 20
    contracts: int = 20


# Tukey's upper fence, capped at p95 because it can exceed the maximum possible share of 1.
_OUTLIER_CUTOFF = "least(p95, p75 + 1.5D * (p75 - p25))"

# Maps each indicator to the names and formulas of the thresholds derived from it.
_CUTOFF_FORMULAS = {
    "rf01_share": {"rf01_share_outlier": _OUTLIER_CUTOFF},
    "rf02_pct_directa_valor": {"rf02_pct_directa_valor_outlier": _OUTLIER_CUTOFF},
    "rf07_dias": {"rf07_ventana.p05": "p05", "rf07_ventana.p95": "p95"},
    "rf08_pct_diciembre": {"rf08_pct_diciembre_p90": "p90"},
    "rf08_ratio_preelectoral": {"rf08_preelectoral_p90": "p90"},
    "rf11_pct_prorroga": {"rf11_pct_prorroga_p90": "p90"},
    "rf19_score": {"rf19_no_evaluable": "p90"},
}


def _unpivot_indicators(rows: DataFrame, **indicators: tuple[str, str]) -> DataFrame:
    """Unpivot indicators, given as (peer group, value) expressions, and drop null peer groups."""
    sample_exprs = {
        name: f"struct({group} AS grupo, CAST({value} AS DOUBLE) AS measured)"
        for name, (group, value) in indicators.items()
    }
    unpivoted = rows.selectExpr(unpivot_expr(sample_exprs, "indicator", "sample"))
    return unpivoted.select("indicator", "sample.*").filter("grupo IS NOT NULL")


def _indicators_by_level(min_sizes: Floors) -> dict[str, tuple[str, str]]:
    """Return (peer group, value) expressions for indicators calibrated by administrative level.

    Values are null for buyer-years below the minimum sample size.
    """
    eligibility = {
        "rf01_share": f"rf01_n_competitivos >= {min_sizes.tenders}",
        "rf02_pct_directa_valor": f"n_contratos >= {min_sizes.contracts}",
        "rf08_pct_diciembre": f"n_contratos >= {min_sizes.contracts}",
        "rf08_ratio_preelectoral": "true",
    }
    return {
        name: ("orden", f"IF({condition}, {name}, NULL)")
        for name, condition in eligibility.items()
    }


def _row_samples(contracts: DataFrame, tenders: DataFrame) -> DataFrame:
    with_buyer = contracts.filter("nit_entidad IS NOT NULL")
    extensions = _unpivot_indicators(
        with_buyer, rf11_pct_prorroga=("tipo_de_contrato", EXTENSION)
    )
    return extensions.union(
        _unpivot_indicators(tenders, rf07_dias=(PEER_GROUP, DAYS_TO_AWARD))
    )


def _compute_cutoffs(samples: DataFrame, min_sizes: Floors) -> DataFrame:
    """Compute cutoffs for all indicators in a single percentile job over the long-format samples."""
    percentiles = exact_percentiles(
        samples,
        ["indicator", "grupo"],
        "measured",
        p05=0.05,
        p25=0.25,
        p75=0.75,
        p90=0.9,
        p95=0.95,
    )
    branches = []
    for indicator, formulas in _CUTOFF_FORMULAS.items():
        entries = ", ".join(
            f"{literal(name)}, {formula}" for name, formula in formulas.items()
        )
        branches.append(f"WHEN {literal(indicator)} THEN map({entries})")
    return percentiles.selectExpr(
        "grupo",
        "n",
        f"explode(CASE indicator {' '.join(branches)} END) AS (umbral, valor)",
    ).select(
        "umbral",
        "grupo",
        "n",
        "valor",
        *named_columns(publicado=f"n >= {min_sizes.group}"),
    )


def buyer_cutoffs(indicators: DataFrame, min_sizes: Floors = Floors()) -> DataFrame:
    """Compute cutoffs for the buyer-year indicators per administrative level.

    ``en_techo`` marks cutoffs at the indicator's upper bound, where the flag can never trigger.
    """
    upper_bound = (
        f"IF(umbral = 'rf08_preelectoral_p90', {BASELINE_MONTHS / PRE_BAN_MONTHS}, 1)"
    )
    cutoffs = _compute_cutoffs(
        _unpivot_indicators(indicators, **_indicators_by_level(min_sizes)), min_sizes
    )
    return cutoffs.select(
        "*",
        *named_columns(en_techo=f"valor >= {upper_bound} - {literal(FLOAT_TOLERANCE)}"),
    )


def row_cutoffs(
    contracts: DataFrame, tenders: DataFrame, min_sizes: Floors = Floors()
) -> DataFrame:
    """Compute cutoffs for days to award (by procedure type and year) and extensions (by contract type)."""
    return _compute_cutoffs(_row_samples(contracts, tenders), min_sizes)


def calibrate_thresholds(
    indicators: DataFrame,
    contracts: DataFrame,
    tenders: DataFrame,
    min_sizes: Floors = Floors(),
) -> DataFrame:
    """Compute all values for a thresholds file.

    Peer groups below the minimum sample size get no cutoff, so their flags are not evaluated.
    """
    buyer_samples = _unpivot_indicators(
        indicators, **_indicators_by_level(min_sizes), rf19_score=("''", "rf19_score")
    )
    samples = buyer_samples.union(_row_samples(contracts, tenders))
    published = _compute_cutoffs(samples, min_sizes).filter(
        "publicado OR umbral = 'rf19_no_evaluable'"
    )
    calibrated = published.select("umbral", "grupo", "valor")
    fixed_thresholds = {
        **NORMATIVE,
        "rf01_min_procesos": min_sizes.tenders,
        "rf05_min_contratos_12m": min_sizes.contracts,
        "rf19_no_evaluable": 1,
    }
    rows = [(name, "", float(value)) for name, value in fixed_thresholds.items()]
    # Opacity scores never exceed 1, so min() picks the calibrated cutoff over the default of 1.
    combined = calibrated.union(
        create_local_dataframe(samples.sparkSession, rows, ROW_SCHEMA)
    )
    return combined.groupBy("umbral", "grupo").agg(*named_columns(valor="min(valor)"))


def calibrate(
    store: Store,
    indicators: DataFrame,
    contracts: DataFrame,
    tenders: DataFrame,
    min_sizes: Floors = Floors(),
) -> Thresholds:
    """Write the calibrated values to the ``CUTOFFS`` table and return them as nested JSON thresholds."""
    stored = store.write(
        CUTOFFS, calibrate_thresholds(indicators, contracts, tenders, min_sizes)
    )
    return Thresholds.from_rows(stored.toLocalIterator())
