"""Procedural red flags: direct award justifications and short bidding periods."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio, total_or_zero
from veedor.functions.procurement import IS_COMPETITIVE, IS_DIRECT, sane
from veedor.functions.published import cleaned
from veedor.metrics.indicators import KEYS
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import exact_percentiles
from veedor.operators.staging import materialize

# Required cleaned columns: from contracts for justifications, from tenders for bidding periods.
JUSTIFICATION_INPUTS = (
    "nit_entidad",
    "modalidad_de_contratacion",
    "justificacion_modalidad",
    "fecha_de_firma",
    "valor_del_contrato",
)
PERIOD_INPUTS = (
    "id_del_proceso",
    "nit_entidad",
    "modalidad_de_contratacion",
    "fecha_de_publicacion",
    "fecha_de_recepcion_de_respuestas",
)

# Minimum peer group size; in smaller groups, the 5th percentile is close to the shortest period.
MIN_PEERS = 40


def summarize_direct_award_justifications(contracts: DataFrame) -> DataFrame:
    """Aggregate each buyer-year's direct awards by legal justification (null if none was given).

    ``share`` is the justification's share of the buyer-year's direct award value, and
    ``share_nacional`` is its share across all buyers that year. A large gap indicates that a buyer
    relies heavily on one exception, such as urgency.
    """
    justifications = materialize(
        contracts.filter(f"nit_entidad IS NOT NULL AND {IS_DIRECT}")
        .groupBy(
            "nit_entidad",
            *named_columns(
                anio="year(fecha_de_firma)", causal=cleaned("justificacion_modalidad")
            ),
        )
        .agg(
            *named_columns(
                n_contratos="count(*)", valor=total_or_zero(sane("valor_del_contrato"))
            )
        )
    )
    groupings = {
        "of_buyer": KEYS,
        "of_ground": ("anio", "causal"),
        "of_year": ("anio",),
    }
    with_totals = justifications
    for total_col, keys in groupings.items():
        totals = justifications.groupBy(*keys).agg(
            *named_columns(**{total_col: "sum(valor)"})
        )
        with_totals = lookup_join(with_totals, totals, keys, null_safe=True)
    return with_totals.select(
        *justifications.columns,
        *named_columns(
            share=ratio("valor", "of_buyer"),
            share_nacional=ratio("of_ground", "of_year"),
        ),
    )


def find_short_bidding_periods(
    tenders: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Flag competitive tenders whose bidding period is below their peer group's 5th percentile.

    A short period favours bidders with advance knowledge. Peers share procedure type and year.
    A deadline before the publication date is treated as a data entry error: the tender gets a null
    flag and is excluded from its peer group. The flag is also null if ``n_pares`` is below
    ``min_peers``.
    """
    peer_keys = ("modalidad_de_contratacion", "anio")
    periods = materialize(
        tenders.filter(IS_COMPETITIVE).select(
            "id_del_proceso",
            "nit_entidad",
            "modalidad_de_contratacion",
            *named_columns(
                anio="year(fecha_de_publicacion)",
                dias="datediff(fecha_de_recepcion_de_respuestas, fecha_de_publicacion)",
            ),
        )
    )
    percentiles = exact_percentiles(
        periods.filter("dias >= 0"), peer_keys, "dias", p05_dias=0.05
    )
    return lookup_join(
        periods, percentiles.withColumnRenamed("n", "n_pares"), peer_keys
    ).select(
        "*",
        *named_columns(
            plazo_corto=f"IF(dias >= 0 AND n_pares >= {min_peers}, dias < p05_dias, NULL)"
        ),
    )
