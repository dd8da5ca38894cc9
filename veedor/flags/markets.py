"""Market-level metrics, where a market is one product category in one department."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import herfindahl_index, named_columns, total
from veedor.functions.procurement import is_market, is_priced, sane
from veedor.metrics.calibration import NORMATIVE
from veedor.metrics.tender_flags import IS_CONTESTED
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import exact_percentiles
from veedor.operators.staging import materialize

MARKET_KEYS = ("categoria", "departamento")
CONTRACT_MARKET_KEYS = ("codigo_de_categoria_principal", "departamento")

# A market is thin if its median number of responses per tender is at or below this threshold.
THIN_MARKET_RESPONSES = 2

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog supplier counts use 2 ** SKETCH_BITS registers, for a standard error of 0.6%.
SKETCH_BITS = 15


def _filter_priced_market_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.filter(
        f"{is_market(*CONTRACT_MARKET_KEYS)} AND {is_priced('valor_del_contrato')}"
    ).withColumnRenamed("codigo_de_categoria_principal", "categoria")


def flag_low_competition(tenders: DataFrame) -> DataFrame:
    """Flag thin markets and awarded competitive tenders with few responses for their market."""
    responses_col = "respuestas_al_procedimiento"
    eligible_tenders = materialize(
        tenders.filter(f"{IS_CONTESTED} AND {responses_col} IS NOT NULL")
        .selectExpr(
            "id_del_proceso",
            "codigo_principal_de_categoria AS categoria",
            "departamento_entidad AS departamento",
            responses_col,
        )
        .filter(is_market(*MARKET_KEYS))
    )
    percentiles = exact_percentiles(
        eligible_tenders, MARKET_KEYS, responses_col, mediana=0.5, p25=0.25
    )
    return lookup_join(
        eligible_tenders, percentiles.withColumnRenamed("n", "n_mercado"), MARKET_KEYS
    ).select(
        "*",
        *named_columns(
            flag_proceso=f"{responses_col} < p25",
            flag_mercado=f"mediana <= {THIN_MARKET_RESPONSES}",
        ),
    )


def compute_market_concentration(contracts: DataFrame) -> DataFrame:
    """Compute each market's supplier concentration (HHI) and top supplier across all years."""
    has_min_sample = (
        f"n_contratos >= {NORMATIVE['rf06_min_contratos']}"
        f" AND n_contratistas >= {NORMATIVE['rf06_min_contratistas']}"
    )
    return (
        _filter_priced_market_contracts(contracts)
        .filter("contratista_key IS NOT NULL")
        .groupBy(*MARKET_KEYS, "contratista_key")
        .agg(*named_columns(signed="count(*)", spend=total("valor_del_contrato")))
        .groupBy(*MARKET_KEYS)
        .agg(
            *named_columns(
                n_contratos="sum(signed)",
                n_contratistas="count(*)",
                valor=total("spend"),
                hhi=herfindahl_index("spend"),
                lider="min(struct(-spend, contratista_key)).contratista_key",
            )
        )
        .select(
            "*",
            *named_columns(
                rf06_flag=f"IF({has_min_sample}, hhi > {NORMATIVE['rf06_hhi_alto']}, NULL)"
            ),
        )
    )


def compute_market_p90(contracts: DataFrame) -> DataFrame:
    """Compute ``p90_mercado``, the exact 90th percentile of each market's valid contract amounts."""
    market_contracts = contracts.filter(is_market(*CONTRACT_MARKET_KEYS))
    amount = sane("valor_del_contrato")
    return exact_percentiles(
        market_contracts, CONTRACT_MARKET_KEYS, amount, p90_mercado=0.9
    ).drop("n")


def estimate_value_quantiles(contracts: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 values of each market's priced contracts."""
    amount = "CAST(valor_del_contrato AS DOUBLE)"
    quantiles = (
        f"percentile_approx({amount}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        _filter_priced_market_contracts(contracts)
        .groupBy(*MARKET_KEYS)
        .agg(
            *named_columns(
                n="count(*)",
                p50=f"{quantiles}[0]",
                p90=f"{quantiles}[1]",
                p99=f"{quantiles}[2]",
            )
        )
    )


def estimate_supplier_counts(contracts: DataFrame) -> DataFrame:
    """Estimate distinct suppliers by department and year, with subtotals and a grand total.

    HyperLogLog sketches are built once per department and year, then merged for the totals.
    """
    levels = "array('departamento_anio', 'departamento', 'anio', 'total')"
    return (
        contracts.filter("contratista_key IS NOT NULL")
        .groupBy("departamento", *named_columns(anio="year(fecha_de_firma)"))
        .agg(
            *named_columns(
                signed="count(*)",
                seen=f"hll_sketch_agg(contratista_key, {SKETCH_BITS})",
            )
        )
        .cube("departamento", "anio")
        .agg(
            *named_columns(
                nivel=f"get({levels}, int(grouping_id()))",
                n_filas="sum(signed)",
                n_contratistas="hll_sketch_estimate(hll_union_agg(seen))",
            )
        )
        .select("nivel", "departamento", "anio", "n_filas", "n_contratistas")
    )
