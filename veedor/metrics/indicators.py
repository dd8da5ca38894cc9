"""Indicators per buyer and year. They do not depend on thresholds, so calibration reuses them.

A buyer's undated contracts and tenders are grouped together under a null year.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData

from veedor.functions.expressions import (
    herfindahl_index,
    literal,
    named_columns,
    ratio,
    total,
    total_or_zero,
)
from veedor.functions.procurement import (
    IS_DIRECT,
    SERVICES,
    is_atypical,
    is_priced,
    sane,
)
from veedor.metrics.tender_flags import IS_CONTESTED, SINGLE_BID, SINGLE_BID_INPUTS
from veedor.operators.joins import lookup_join, full_outer_join_all

KEYS = ("nit_entidad", "anio")

# Clean-layer columns required to compute the indicators.
CONTRACT_INPUTS = (
    "nit_entidad",
    "contratista_key",
    "modalidad_de_contratacion",
    "tipo_de_contrato",
    "fecha_de_firma",
    "valor_del_contrato",
)
TENDER_INPUTS = (
    "nit_entidad",
    "documento_proveedor_adjudicado",
    "fecha_de_publicacion",
    *SINGLE_BID_INPUTS,
)

# Start dates of the bans on direct awards before presidential elections.
BAN_STARTS = (date(2018, 1, 27), date(2022, 1, 29), date(2026, 1, 31))
PRE_BAN_MONTHS = 2
BASELINE_MONTHS = 12

OPACITY_COMPONENTS = (
    "rf19_pct_contratistas_no_resueltos",
    "rf19_pct_valor_cero",
    "rf19_pct_valor_atipico",
    "rf19_pct_procesos_sin_proveedor",
)

_AMOUNT = sane("valor_del_contrato")


def _group_by_buyer_year(
    df: DataFrame, date_column: str, *extra_keys: str
) -> GroupedData:
    with_buyer = df.filter("nit_entidad IS NOT NULL")
    return with_buyer.groupBy(
        "nit_entidad", *named_columns(anio=f"year({date_column})"), *extra_keys
    )


def _share_of_rows(condition: str) -> str:
    return ratio(f"count_if({condition})", "count(*)")


def _share_of_value(condition: str) -> str:
    return ratio(total_or_zero(_AMOUNT, condition), total(_AMOUNT))


def tender_shares(tenders: DataFrame) -> DataFrame:
    """Compute the single-bid share of competitive tenders and the share of awards with no supplier."""
    competitive_count = f"count_if({IS_CONTESTED})"
    single_bid_count = f"count_if({SINGLE_BID})"
    return _group_by_buyer_year(tenders, "fecha_de_publicacion").agg(
        *named_columns(
            rf01_n_competitivos=competitive_count,
            rf01_n_single_bid=single_bid_count,
            rf01_share=ratio(single_bid_count, competitive_count),
            rf19_pct_procesos_sin_proveedor=ratio(
                "count_if(adjudicado AND documento_proveedor_adjudicado IS NULL)",
                "count_if(adjudicado)",
            ),
        )
    )


def contract_shares(contracts: DataFrame) -> DataFrame:
    """Compute the shares of direct awards, December spend and unusable records per buyer-year.

    The strict shares exclude service contracts from the numerator only.
    """
    is_strictly_direct = f"{IS_DIRECT} AND tipo_de_contrato <> {literal(SERVICES)}"
    return _group_by_buyer_year(contracts, "fecha_de_firma").agg(
        *named_columns(
            n_contratos="count(*)",
            valor_total_sano=total(_AMOUNT),
            rf02_pct_directa_n=_share_of_rows(IS_DIRECT),
            rf02_pct_directa_valor=_share_of_value(IS_DIRECT),
            rf02_pct_directa_n_estricta=_share_of_rows(is_strictly_direct),
            rf02_pct_directa_valor_estricta=_share_of_value(is_strictly_direct),
            rf08_pct_diciembre=_share_of_value("month(fecha_de_firma) = 12"),
            rf19_pct_contratistas_no_resueltos=_share_of_rows(
                "contratista_key IS NULL"
            ),
            rf19_pct_valor_cero=_share_of_rows("coalesce(valor_del_contrato, 0) = 0"),
            rf19_pct_valor_atipico=_share_of_rows(is_atypical("valor_del_contrato")),
        )
    )


def supplier_concentration(contracts: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index over priced contracts with a resolved supplier.

    ``n_contratos`` counts all contracts in the buyer-year, including those excluded from the index.
    """
    is_eligible = f"contratista_key IS NOT NULL AND {is_priced('valor_del_contrato')}"
    return (
        _group_by_buyer_year(contracts, "fecha_de_firma", "contratista_key")
        .agg(
            *named_columns(
                signed="count(*)", spend=total("valor_del_contrato", is_eligible)
            )
        )
        .groupBy(*KEYS)
        .agg(
            *named_columns(
                n_contratos="sum(signed)",
                rf06_hhi=herfindahl_index("spend"),
                rf06_n_contratistas="count(spend)",
            )
        )
        .filter("rf06_n_contratistas > 0")
    )


def pre_election_ratio(
    contracts: DataFrame, ban_starts: Sequence[date] = BAN_STARTS
) -> DataFrame:
    """Compute the ratio of monthly direct-award spend just before a ban to its baseline.

    The baseline covers the 12 months before the ban. Results are keyed by the year the ban starts.
    """
    if len({start.year for start in ban_starts}) < len(ban_starts):
        raise ValueError("at most one ban can start in a year")
    ban_dates = f"CAST(array({', '.join(map(literal, ban_starts))}) AS ARRAY<DATE>)"

    def is_in_lookback(months: int) -> str:
        return f"fecha_de_firma >= add_months(ban, -{months}) AND fecha_de_firma < ban"

    baseline_contracts = (
        contracts.filter(f"{IS_DIRECT} AND {_AMOUNT} IS NOT NULL")
        .selectExpr("*", f"explode({ban_dates}) AS ban")
        .filter(is_in_lookback(BASELINE_MONTHS))
    )
    pre_ban_avg = ratio(
        total_or_zero(_AMOUNT, is_in_lookback(PRE_BAN_MONTHS)), str(PRE_BAN_MONTHS)
    )
    baseline_avg = ratio(total(_AMOUNT), str(BASELINE_MONTHS))
    return _group_by_buyer_year(baseline_contracts, "ban").agg(
        *named_columns(rf08_ratio_preelectoral=ratio(pre_ban_avg, baseline_avg))
    )


def with_opacity_score(shares: DataFrame) -> DataFrame:
    """Add ``rf19_score``, the mean of the non-null opacity components."""
    component_sum = " + ".join(
        f"coalesce({column}, 0)" for column in OPACITY_COMPONENTS
    )
    non_null_count = " + ".join(
        f"nvl2({column}, 1, 0)" for column in OPACITY_COMPONENTS
    )
    return shares.select(
        "*", *named_columns(rf19_score=ratio(component_sum, non_null_count))
    )


def buyer_year_indicators(
    contracts: DataFrame,
    tenders: DataFrame,
    buyers: DataFrame,
    ban_starts: Sequence[date] = BAN_STARTS,
) -> DataFrame:
    """Join all indicators with the attributes from ``buyers``. Inapplicable indicators are null."""
    indicator_dfs = [
        contract_shares(contracts),
        tender_shares(tenders),
        supplier_concentration(contracts).drop("n_contratos"),
        pre_election_ratio(contracts, ban_starts),
    ]
    indicators = with_opacity_score(full_outer_join_all(indicator_dfs, KEYS))
    return lookup_join(indicators, buyers.drop("n_contratos"), "nit_entidad")
