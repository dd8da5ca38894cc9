"""Deterministic samples for manual inspection.

Only IDs and sort keys are ranked; the full rows are then joined back on the sampled IDs.
"""

from pyspark.sql import DataFrame

from veedor.functions.published import as_date
from veedor.operators.ordering import top_n_per_group
from veedor.operators.rows import derive

CONTRACTS_PER_YEAR = 10_000
SAMPLE_YEAR_RANGE = (2015, 2026)
TENDER_SAMPLE_SIZE = 20_000


def sample_contracts_per_year(
    raw_contracts: DataFrame,
    size: int = CONTRACTS_PER_YEAR,
    year_range: tuple[int, int] = SAMPLE_YEAR_RANGE,
) -> DataFrame:
    """Return the first ``size`` rows by contract ID for each signature year in ``year_range``."""
    candidates = derive(
        raw_contracts,
        "socrata_id",
        "id_contrato",
        anio=f"year({as_date('fecha_de_firma')})",
    ).filter(f"anio BETWEEN {year_range[0]} AND {year_range[1]}")
    return top_n_per_group(
        candidates, ["anio"], "id_contrato NULLS LAST, socrata_id", size, "posicion"
    )


def sample_latest_tenders(
    raw_tenders: DataFrame, size: int = TENDER_SAMPLE_SIZE
) -> DataFrame:
    """Return the ``size`` most recently published tender rows."""
    candidates = derive(
        raw_tenders,
        "socrata_id",
        "id_del_proceso",
        fecha_de_publicacion=as_date("fecha_de_publicacion_del"),
        estado_resumen="estado_resumen",
    )
    order_by = "fecha_de_publicacion DESC NULLS LAST, socrata_id"
    return top_n_per_group(candidates, [], order_by, size, "posicion")


def join_raw_columns(
    raw: DataFrame, sample: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return all raw columns for the sampled rows, plus ``extra_columns`` from the sample."""
    return raw.join(sample.select("socrata_id", *extra_columns), "socrata_id")
