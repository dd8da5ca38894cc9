"""Contract-level red flag for extensions: days added relative to the original term."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.functions.procurement import IS_DIRECT
from veedor.metrics.thresholds import Thresholds

# Clean-layer contract columns required to compute the flag.
INPUTS = (
    "id_contrato",
    "nit_entidad",
    "departamento",
    "contratista_key",
    "modalidad_de_contratacion",
    "tipo_de_contrato",
    "valor_del_contrato",
    "valor_atipico",
    "fecha_de_firma",
    "fecha_de_inicio",
    "fecha_de_fin",
    "dias_adicionados",
)

_ADDED_DAYS = "coalesce(dias_adicionados, 0L)"

# The published end date already includes the added days.
ORIGINAL_TERM = f"(datediff(fecha_de_fin, fecha_de_inicio) - {_ADDED_DAYS})"
EXTENSION = f"IF({ORIGINAL_TERM} > 0, try_divide({_ADDED_DAYS}, {ORIGINAL_TERM}), NULL)"


def contract_metrics(contracts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build the contract metrics table, with one row per clean contract that has a buyer.

    An extension is flagged if it exceeds both the fixed minimum and the p90 for its contract type.
    """
    with_buyer = contracts.select(*INPUTS).filter("nit_entidad IS NOT NULL")
    with_cutoffs = thresholds.attach(
        with_buyer, "tipo_de_contrato", usual="rf11_pct_prorroga_p90"
    )
    cutoff = f"nvl2(usual, greatest(usual, {thresholds.number('rf11_min_pct')}), NULL)"
    return with_cutoffs.select(
        "id_contrato",
        "nit_entidad",
        "departamento",
        *named_columns(anio="year(fecha_de_firma)"),
        "contratista_key",
        "modalidad_de_contratacion",
        "tipo_de_contrato",
        *named_columns(es_directa=IS_DIRECT, valor="valor_del_contrato"),
        "valor_atipico",
        *named_columns(
            plazo_original_dias=ORIGINAL_TERM,
            rf11_pct_prorroga=EXTENSION,
            rf11_flag=thresholds.exceeds(EXTENSION, cutoff),
        ),
    )
