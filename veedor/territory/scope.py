"""Shared inputs for all territorial comparisons: recent contracts and competitive tenders."""

from datetime import date

from pyspark.sql import DataFrame

from veedor.functions.expressions import literal
from veedor.functions.procurement import IS_COMPETITIVE, drew_one_bid
from veedor.functions.published import as_amount, as_date, as_integer
from veedor.operators.rows import derive

DEFAULT_START_DATE = date(2022, 1, 1)
PILOT_DEPARTMENT = "Boyacá"
CANDIDATE_DEPARTMENTS = (PILOT_DEPARTMENT, "Magdalena", "Antioquia")


def _department_or_default(column: str) -> str:
    return f"IF({column} <> '', {column}, 'SIN_DEPTO')"


def select_recent_contracts(
    raw_contracts: DataFrame, since: date, *extra_columns: str
) -> DataFrame:
    """Select department, ``amount`` and raw ``extra_columns`` of contracts signed since a date."""
    return derive(
        raw_contracts.filter(f"{as_date('fecha_de_firma')} >= {literal(since)}"),
        *extra_columns,
        departamento=_department_or_default("departamento"),
        amount=as_amount("valor_del_contrato"),
    )


def contested_tenders(
    raw_tenders: DataFrame, since: date, **extra_columns: str
) -> DataFrame:
    """Select awarded competitive tenders published on or after ``since``.

    The result contains the department, ``single_bid`` and ``extra_columns``.
    """
    competitive_tenders = raw_tenders.filter(f"adjudicado = 'Si' AND {IS_COMPETITIVE}")
    return derive(
        competitive_tenders.filter(
            f"{as_date('fecha_de_publicacion_del')} >= {literal(since)}"
        ),
        departamento=_department_or_default("departamento_entidad"),
        single_bid=drew_one_bid(
            as_integer("proveedores_unicos_con"),
            as_integer("respuestas_al_procedimiento"),
        ),
        **extra_columns,
    )
