"""Tender-level red flags: single bidding and unusual time from publication to award."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.functions.procurement import IS_COMPETITIVE, drew_one_bid
from veedor.metrics.thresholds import Thresholds

# Cleaned tender columns required to compute the flags.
SINGLE_BID_INPUTS = (
    "modalidad_de_contratacion",
    "adjudicado",
    "proveedores_unicos_con",
    "respuestas_al_procedimiento",
)
INPUTS = (
    "id_del_proceso",
    "notice_uid",
    "nit_entidad",
    "departamento_entidad",
    "fecha_de_publicacion",
    "fecha_adjudicacion",
    *SINGLE_BID_INPUTS,
)

IS_CONTESTED = f"({IS_COMPETITIVE} AND adjudicado)"
_ONE_BID = drew_one_bid("proveedores_unicos_con", "respuestas_al_procedimiento")
SINGLE_BID = f"IF({IS_CONTESTED}, {_ONE_BID}, NULL)"
DAYS_TO_AWARD = "datediff(fecha_adjudicacion, fecha_de_publicacion)"
PEER_GROUP = "concat(modalidad_de_contratacion, '|', year(fecha_de_publicacion))"


def with_tender_flags(tenders: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add flags to cleaned tenders, using days-to-award cutoffs per procedure type and year."""
    with_cutoffs = thresholds.attach(
        tenders,
        PEER_GROUP,
        fewest_days="rf07_ventana.p05",
        most_days="rf07_ventana.p95",
    )
    return with_cutoffs.select(
        *tenders.columns,
        *named_columns(
            anio="year(fecha_de_publicacion)",
            es_competitivo=IS_COMPETITIVE,
            rf01_single_bid=SINGLE_BID,
            rf07_dias=DAYS_TO_AWARD,
            rf07_ventana=f"""CASE
                WHEN {thresholds.exceeds("fewest_days", DAYS_TO_AWARD)} THEN 'corta'
                WHEN {thresholds.exceeds(DAYS_TO_AWARD, "most_days")} THEN 'larga'
            END""",
        ),
    )


def tender_metrics(tenders: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build the tender metrics table, with one row per cleaned tender row."""
    return with_tender_flags(tenders.select(*INPUTS), thresholds).select(
        "id_del_proceso",
        "notice_uid",
        "nit_entidad",
        "departamento_entidad",
        "anio",
        "modalidad_de_contratacion",
        "adjudicado",
        "proveedores_unicos_con",
        "respuestas_al_procedimiento",
        "es_competitivo",
        "rf01_single_bid",
        "rf07_dias",
        "rf07_ventana",
    )
