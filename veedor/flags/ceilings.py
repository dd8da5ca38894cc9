"""Detection of split purchases and bunching just below the small-purchase ceiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal, named_columns, ratio, total
from veedor.functions.procurement import (
    IS_COMPETITIVE,
    IS_DIRECT,
    SMALL_PURCHASE,
    is_priced,
)
from veedor.metrics.indicators import KEYS
from veedor.operators.joins import full_outer_join_all
from veedor.operators.ordering import cumulative_counts, greatest_row, over
from veedor.operators.rows import derive

DEFAULT_CEILING = 40_000_000
MIN_SPLIT_CONTRACTS = 3
SPLIT_WINDOW_DAYS = 90

# Cleaned contract columns required to detect split purchases by supplier and by product family.
_SPLIT_BASE_COLUMNS = (
    "id_contrato",
    "nit_entidad",
    "fecha_de_firma",
    "valor_del_contrato",
)
SPLIT_INPUTS = (*_SPLIT_BASE_COLUMNS, "contratista_key")
FAMILY_INPUTS = (
    *_SPLIT_BASE_COLUMNS,
    "codigo_de_categoria_principal",
    "modalidad_de_contratacion",
)

_PERIOD_COLUMNS = ("fecha", "n_contratos", "valor", "primera_firma")

# The legal small-purchase ceilings in monthly minimum wages; a buyer's budget sets its tier.
CEILING_STEPS = (28, 45, 65, 85, 100)

# The legal monthly minimum wage in pesos, by year.
MINIMUM_WAGES = {
    2015: 644_350,
    2016: 689_455,
    2017: 737_717,
    2018: 781_242,
    2019: 828_116,
    2020: 877_803,
    2021: 908_526,
    2022: 1_000_000,
    2023: 1_160_000,
    2024: 1_300_000,
    2025: 1_423_500,
    2026: 1_750_905,
}

# Minimum number of small purchases for a reliable ceiling estimate.
MIN_PURCHASES_FOR_ESTIMATE = 10

IS_SMALL_PURCHASE = f"(modalidad_de_contratacion = {literal(SMALL_PURCHASE)})"
IS_SIMPLIFIED_PROCEDURE = f"({IS_SMALL_PURCHASE} OR {IS_DIRECT})"


def aggregate_daily_purchases(
    contracts: DataFrame, group_key: str, min_contracts: int, window_days: int
) -> DataFrame:
    """Aggregate contracts at or below the ceiling by buyer, ``group_key`` and day.

    ``is_split`` marks days whose trailing window has at least ``min_contracts`` contracts and a
    total above the ceiling. ``techo`` must be constant for a given buyer and day. Aggregating by
    day first limits each window to at most one row per calendar day.
    """
    keys = ["nit_entidad", group_key]
    window = over(
        keys,
        "unix_date(fecha)",
        f"RANGE BETWEEN {window_days} PRECEDING AND CURRENT ROW",
    )
    return (
        contracts.select(group_key, "techo", *_SPLIT_BASE_COLUMNS)
        .dropna(subset=[*keys, "fecha_de_firma"])
        .filter("valor_del_contrato > 0 AND valor_del_contrato <= techo")
        .distinct()
        .groupBy(*keys, *named_columns(fecha="fecha_de_firma"))
        .agg(
            *named_columns(
                techo="max(techo)", signed="count(*)", spend=total("valor_del_contrato")
            )
        )
        .select(
            "*",
            *named_columns(
                n_contratos=f"sum(signed) {window}",
                valor=f"sum(spend) {window}",
                primera_firma=f"min(fecha) {window}",
            ),
        )
        .select(
            "*",
            *named_columns(
                is_split=f"n_contratos >= {min_contracts} AND valor > techo"
            ),
        )
    )


def _find_periods_over_ceiling(
    contracts: DataFrame,
    group_key: str,
    ceiling: int,
    min_contracts: int,
    window_days: int,
) -> DataFrame:
    with_ceiling = contracts.select("*", *named_columns(techo=literal(ceiling)))
    splits = aggregate_daily_purchases(
        with_ceiling, group_key, min_contracts, window_days
    ).filter("is_split")
    return splits.select("nit_entidad", group_key, *_PERIOD_COLUMNS)


def find_split_purchases(
    contracts: DataFrame,
    ceiling: int = DEFAULT_CEILING,
    min_contracts: int = MIN_SPLIT_CONTRACTS,
    window_days: int = SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Find days when a buyer-supplier pair's rolling total of small contracts exceeds the ceiling."""
    return _find_periods_over_ceiling(
        contracts, "contratista_key", ceiling, min_contracts, window_days
    )


def find_split_purchases_by_family(
    contracts: DataFrame,
    ceiling: int = DEFAULT_CEILING,
    min_contracts: int = MIN_SPLIT_CONTRACTS,
    window_days: int = SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Find splits among small-purchase procedures by buyer and product family, across suppliers.

    The family is the first four digits of the eight-digit category code.
    """
    family = (
        r"regexp_substr(codigo_de_categoria_principal, r'(?<!\d)\d{4}(?=\d{4}(?!\d))')"
    )
    small_purchases = derive(
        contracts.filter(IS_SMALL_PURCHASE), *_SPLIT_BASE_COLUMNS, familia=family
    )
    return _find_periods_over_ceiling(
        small_purchases, "familia", ceiling, min_contracts, window_days
    )


def _count_by_value_band(
    contracts: DataFrame, keys: Sequence[str], ceiling: str
) -> DataFrame:
    def in_band(low: str, high: str) -> str:
        amount_col = "valor_del_contrato"
        return (
            f"{amount_col} > {low} * {ceiling} AND {amount_col} <= {high} * {ceiling}"
        )

    is_near_ceiling = f"{IS_SIMPLIFIED_PROCEDURE} AND {in_band('0.8', '1.1')}"
    return (
        contracts.filter(f"nit_entidad IS NOT NULL AND {is_near_ceiling}")
        .groupBy(*keys)
        .agg(
            *named_columns(
                n_inferior=f"count_if({in_band('0.8', '0.9')})",
                n_justo_debajo=f"count_if({in_band('0.9', '1.0')})",
                n_superior=f"count_if({in_band('1.0', '1.1')})",
            )
        )
        .select(
            "*",
            *named_columns(
                exceso=ratio("2 * n_justo_debajo", "n_inferior + n_superior")
            ),
        )
    )


def compute_bunching(contracts: DataFrame, ceiling: int = DEFAULT_CEILING) -> DataFrame:
    """Compare each buyer's simplified-procedure count just below the ceiling with adjacent bands."""
    return _count_by_value_band(contracts, ["nit_entidad"], literal(ceiling))


def infer_ceilings(contracts: DataFrame, tenders: DataFrame) -> DataFrame:
    """Estimate each buyer-year's small-purchase ceiling, which depends on an unpublished budget.

    The estimate uses the contract amounts and tender budgets of competitive procedures.
    ``techo`` is the small-purchase amount that best separates small purchases from the other
    procedures, which is more robust to outliers than the maximum. ``n_discordantes`` counts the
    misclassified amounts. ``techo_legal`` is the lowest legal ceiling at or above the estimate,
    or null if there is none or the year's minimum wage is unknown.
    """

    def select_amounts(df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
        priced = df.filter(f"{IS_COMPETITIVE} AND {is_priced(amount_col)}")
        columns = named_columns(
            anio=f"year({date_col})", amount=amount_col, is_small=IS_SMALL_PURCHASE
        )
        return priced.select("nit_entidad", *columns).dropna()

    amounts = select_amounts(contracts, "fecha_de_firma", "valor_del_contrato").union(
        select_amounts(tenders, "fecha_de_publicacion", "precio_base")
    )
    distribution = cumulative_counts(
        amounts,
        KEYS,
        "amount",
        small="count_if(is_small)",
        heavy="count_if(NOT is_small)",
    )
    candidate_ceilings = distribution.filter("small > 0").select(
        *KEYS,
        *named_columns(
            n_minima_cuantia="small_total",
            n_otras="heavy_total",
            techo="amount",
            n_discordantes="small_total - small_through + heavy_through",
        ),
    )
    wage_entries = ", ".join(f"{year}, {wage}L" for year, wage in MINIMUM_WAGES.items())
    minimum_wage = f"try_element_at(map({wage_entries}), anio)"
    when_clauses = (
        f"WHEN techo <= {step} * {minimum_wage} THEN {step}" for step in CEILING_STEPS
    )
    return greatest_row(candidate_ceilings, KEYS, ["-n_discordantes", "-techo"]).select(
        "*",
        *named_columns(
            salarios_minimos=f"CASE {' '.join(when_clauses)} END",
            techo_legal=f"CAST(salarios_minimos * {minimum_wage} AS DECIMAL(24, 2))",
            fiable=f"n_minima_cuantia >= {MIN_PURCHASES_FOR_ESTIMATE}",
        ),
    )


def resolve_effective_ceilings(
    contracts: DataFrame, inferred: DataFrame, default: int = DEFAULT_CEILING
) -> DataFrame:
    """Return ``techo`` per buyer and signing year: the estimate if reliable, otherwise ``default``."""
    buyer_years = (
        contracts.select("nit_entidad", *named_columns(anio="year(fecha_de_firma)"))
        .dropna()
        .distinct()
    )
    return buyer_years.join(inferred.filter("fiable"), list(KEYS), "left").select(
        *KEYS,
        *named_columns(techo=f"CAST(coalesce(techo, {default}) AS DECIMAL(24, 2))"),
        *named_columns(techo_estimado="fiable IS TRUE"),
    )


def with_buyer_ceiling(contracts: DataFrame, ceilings: DataFrame) -> DataFrame:
    """Add the signing year and buyer's ceiling, dropping contracts with no buyer or signing date."""
    return contracts.select("*", *named_columns(anio="year(fecha_de_firma)")).join(
        ceilings, list(KEYS)
    )


def find_buyer_ceiling_splits(
    daily_purchases: DataFrame, ceilings: DataFrame
) -> DataFrame:
    """Return the splits flagged by ``aggregate_daily_purchases``.

    Each row includes the ceiling exceeded and whether that ceiling is an estimate.
    """
    splits = daily_purchases.filter("is_split").select(
        "nit_entidad",
        "contratista_key",
        *_PERIOD_COLUMNS,
        *named_columns(anio="year(fecha)"),
    )
    return splits.join(ceilings, list(KEYS))


def compute_buyer_ceiling_flags(
    contracts: DataFrame,
    daily_purchases: DataFrame,
    ceilings: DataFrame,
    window_days: int = SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Compute bunching and split-purchase metrics for each buyer-year using its own ceiling.

    A day's small contracts belong to a split if one ends within ``window_days`` after that day.
    They are counted once, in their signing year, even if they fall in overlapping windows.
    """
    partition_keys = ["nit_entidad", "contratista_key"]
    forward_window = over(
        partition_keys,
        "unix_date(fecha)",
        f"RANGE BETWEEN CURRENT ROW AND {window_days} FOLLOWING",
    )
    aggregations = {
        "n_fraccionamientos": "count_if(is_split)",
        "n_contratistas": "count(DISTINCT IF(is_split, contratista_key, NULL))",
        "valor_fraccionado": total("spend"),
    }
    splits = (
        daily_purchases.select(
            "*", *named_columns(in_split=f"max(is_split) {forward_window}")
        )
        .filter("in_split")
        .groupBy("nit_entidad", *named_columns(anio="year(fecha)"))
        .agg(*named_columns(**aggregations))
    )
    return full_outer_join_all(
        [ceilings, _count_by_value_band(contracts, KEYS, "techo"), splits], KEYS
    ).select(
        *ceilings.columns,
        *named_columns(n_justo_debajo="coalesce(n_justo_debajo, 0)"),
        "exceso",
        *named_columns(**{name: f"coalesce({name}, 0)" for name in aggregations}),
    )
