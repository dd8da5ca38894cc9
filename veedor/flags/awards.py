"""Red flags that compare awards with their budgets, contracts and bids."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio
from veedor.functions.procurement import is_priced
from veedor.metrics.tender_flags import IS_CONTESTED, SINGLE_BID
from veedor.operators.joins import broadcast_if_fits, lookup_join
from veedor.operators.ordering import exact_percentiles, rank_descending
from veedor.operators.staging import materialize

# SQL decimal literals rather than floats, so comparisons at the threshold are exact.
NEAR_BUDGET_RATIO = "0.98"
VALUE_GAP_THRESHOLD = "0.1"

BUDGET_COLUMNS = (
    "id_del_proceso",
    "id_adjudicacion",
    "nit_entidad",
    "modalidad_de_contratacion",
    "precio_base",
    "valor_total_adjudicacion",
)
GAP_COLUMNS = (
    "id_contrato",
    "notice_uid",
    "modalidad_de_contratacion",
    "valor_del_contrato",
)


def compare_awards_to_budget(tenders: DataFrame, *extra_columns: str) -> DataFrame:
    """Flag competitive awards near or above budget, since competition should lower the price."""
    has_amounts = "precio_base > 0 AND valor_total_adjudicacion > 0"
    band = f"""CASE
        WHEN valor_total_adjudicacion > precio_base THEN 'superior'
        WHEN valor_total_adjudicacion >= {NEAR_BUDGET_RATIO} * precio_base THEN 'pegado'
        ELSE 'normal'
    END"""
    return tenders.filter(IS_CONTESTED).select(
        *BUDGET_COLUMNS,
        *extra_columns,
        *named_columns(
            ratio=f"IF({has_amounts}, {ratio('valor_total_adjudicacion', 'precio_base')}, NULL)",
            banda=f"IF({has_amounts}, {band}, NULL)",
            rf03_flag="banda <> 'normal'",
        ),
    )


def with_award_gaps(
    contracts: DataFrame, tenders: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the value and date gaps between each contract and its award, and flag large gaps.

    An ``inner`` join drops contracts with no matching award.
    """
    awards = (
        tenders.filter("adjudicado")
        .groupBy("notice_uid")
        .agg(
            *named_columns(
                valor_adjudicado="max(valor_total_adjudicacion)",
                awarded="min(fecha_adjudicacion)",
            )
        )
    )
    is_comparable = f"{is_priced('valor_del_contrato')} AND valor_adjudicado > 0"
    value_diff = f"IF({is_comparable}, valor_del_contrato - valor_adjudicado, NULL)"
    gaps = materialize(
        lookup_join(contracts, awards, "notice_uid", how).select(
            *contracts.columns,
            "valor_adjudicado",
            *named_columns(
                gap_valor=ratio(value_diff, "valor_adjudicado"),
                gap_dias="datediff(fecha_de_firma, awarded)",
            ),
        )
    )
    modality_keys = ["modalidad_de_contratacion"]
    cutoffs = materialize(
        exact_percentiles(gaps, modality_keys, "gap_dias", p95_dias=0.95).drop("n")
    )
    cutoff_lookup = broadcast_if_fits(
        cutoffs, "octet_length(modalidad_de_contratacion)"
    )
    flag = f"abs({value_diff}) > {VALUE_GAP_THRESHOLD} * valor_adjudicado OR gap_dias > p95_dias"
    return lookup_join(gaps, cutoff_lookup, modality_keys).select(
        "*", *named_columns(rf12_flag=flag)
    )


def find_award_contract_gaps(contracts: DataFrame, tenders: DataFrame) -> DataFrame:
    """Return contracts with a matching award, flagging large value gaps or signing delays."""
    gap_inputs = contracts.select(*GAP_COLUMNS, "fecha_de_firma")
    return with_award_gaps(gap_inputs, tenders, "inner").drop("fecha_de_firma")


def rank_sole_bidders(tenders: DataFrame, raw_bids: DataFrame) -> DataFrame:
    """Rank each buyer's suppliers by how often the bid records confirm them as the sole bidder."""
    sole_bidders = (
        raw_bids.groupBy(*named_columns(id_del_proceso="id_procedimiento"))
        .agg(
            *named_columns(
                codigo_proveedor="min(codigo_proveedor)", other="max(codigo_proveedor)"
            )
        )
        .filter("codigo_proveedor = other")
    )
    single_bid_tenders = (
        tenders.filter(SINGLE_BID)
        .select("nit_entidad", "id_del_proceso")
        .dropna()
        .distinct()
    )
    counts = materialize(
        lookup_join(single_bid_tenders, sole_bidders, "id_del_proceso")
        .groupBy("nit_entidad", "codigo_proveedor")
        .agg(*named_columns(n_procesos="count(*)"))
    )
    buyer_totals = counts.groupBy("nit_entidad").agg(
        *named_columns(n_single_bid_entidad="sum(n_procesos)")
    )
    confirmed_counts = counts.filter("codigo_proveedor IS NOT NULL")
    ranked = rank_descending(
        confirmed_counts, ["nit_entidad"], ["n_procesos"], "puesto"
    )
    return lookup_join(ranked, buyer_totals, "nit_entidad").select(
        *counts.columns,
        "n_single_bid_entidad",
        *named_columns(share=ratio("n_procesos", "n_single_bid_entidad")),
        "puesto",
    )
