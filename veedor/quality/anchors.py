"""Benchmarks: known reference values that a correct load and build must closely match."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns, rounded_ratio, total
from veedor.functions.procurement import IS_COMPETITIVE, IS_DIRECT, drew_one_bid, sane
from veedor.functions.published import as_amount, as_integer
from veedor.operators.rows import unpivot_expr

PILOT = "Boyacá"
CONTROL = "Nariño"
FIRST_YEAR = 2022

# Values measured on the national data when the pilot department was chosen.
EXPECTED_BENCHMARKS = {
    "boyaca_competitivos": 19736.0,
    "boyaca_sb_pct": 54.7,
    "narino_sb_pct": 9.4,
    "nacional_sb_pct": 27.0,
    "boyaca_valor_bn": 14.1,
    "boyaca_directa_pct": 34.7,
}
_BILLON = 10**12


def _compare_with_expected(
    totals: DataFrame, benchmark_exprs: dict[str, str], suffix: str = ""
) -> DataFrame:
    pairs = {
        name
        + suffix: f"struct(double({actual}) AS got, {literal(EXPECTED_BENCHMARKS[name])} AS expected)"
        for name, actual in benchmark_exprs.items()
    }
    return totals.selectExpr(unpivot_expr(pairs, "anchor", "pair")).select(
        "anchor", "pair.*"
    )


def _compute_tender_benchmarks(
    competitive_tenders: DataFrame, is_single_bid: str
) -> DataFrame:
    region_filters = {
        "boyaca": f"departamento_entidad = {literal(PILOT)}",
        "narino": f"departamento_entidad = {literal(CONTROL)}",
        "nacional": "true",
    }
    counts = {}
    benchmark_exprs = {"boyaca_competitivos": "boyaca"}
    for region, condition in region_filters.items():
        counts[region] = f"count_if({condition})"
        counts[f"{region}_single"] = f"count_if({condition} AND {is_single_bid})"
        benchmark_exprs[f"{region}_sb_pct"] = rounded_ratio(
            f"100 * {region}_single", region, 1
        )
    return _compare_with_expected(
        competitive_tenders.agg(*named_columns(**counts)), benchmark_exprs
    )


def _compute_contract_benchmarks(
    contracts: DataFrame, amount: str, suffix: str = ""
) -> DataFrame:
    totals = contracts.filter(f"departamento = {literal(PILOT)}").agg(
        *named_columns(spend=total(amount), direct=total(amount, IS_DIRECT))
    )
    benchmark_exprs = {
        "boyaca_valor_bn": rounded_ratio("spend", str(_BILLON), 1),
        "boyaca_directa_pct": rounded_ratio("100 * direct", "spend", 1),
    }
    return _compare_with_expected(totals, benchmark_exprs, suffix)


def raw_anchors(raw_contracts: DataFrame, raw_tenders: DataFrame) -> DataFrame:
    """Compute benchmarks as first measured: raw rows, dates compared as strings, uncapped sums."""
    start_date = f"'{FIRST_YEAR}-01-01'"
    competitive_tenders = raw_tenders.filter(
        f"fecha_de_publicacion_del >= {start_date} AND adjudicado = 'Si' AND {IS_COMPETITIVE}"
    )
    is_single_bid = drew_one_bid(
        as_integer("proveedores_unicos_con"), as_integer("respuestas_al_procedimiento")
    )
    signed_contracts = raw_contracts.filter(f"fecha_de_firma >= {start_date}")
    return _compute_tender_benchmarks(competitive_tenders, is_single_bid).union(
        _compute_contract_benchmarks(signed_contracts, as_amount("valor_del_contrato"))
    )


def metrics_anchors(
    contract_metrics: DataFrame, tender_metrics: DataFrame
) -> DataFrame:
    """Compute benchmarks from the metrics layer, using clean rows and plausible amounts.

    Deduplication lowers counts by design, so only percentages and total value are compared.
    """
    year_filter = f"anio >= {FIRST_YEAR}"
    competitive_tenders = tender_metrics.filter(
        f"{year_filter} AND es_competitivo AND adjudicado"
    )
    single_bid_rates = _compute_tender_benchmarks(
        competitive_tenders, "rf01_single_bid"
    ).filter("endswith(anchor, '_pct')")
    return single_bid_rates.union(
        _compute_contract_benchmarks(
            contract_metrics.filter(year_filter), sane("valor"), "_sano"
        )
    )
