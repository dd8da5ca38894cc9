"""Date validation: count and nullify invalid dates without dropping their rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from veedor.functions.expressions import literal, named_columns
from veedor.functions.procurement import (
    AS_OF,
    MIN_PLAUSIBLE_DATE,
    latest_plausible_day,
    plausible,
)
from veedor.functions.published import as_date
from veedor.operators.rows import derive
from veedor.sources.datasets import Dataset

# Signature date column for each contract dataset.
SIGNATURE_DATE_COLUMNS = {
    "contratos": "fecha_de_firma",
    "legado": "fecha_de_firma_del_contrato",
    "integrado": "fecha_de_firma_del_contrato",
}


def validate_dates(
    dataset: Dataset, raw: DataFrame, column: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each row's ID, raw date string, parsed date and validation status."""
    parsed = derive(
        raw,
        tabla=f"'raw_{dataset.name}'",
        fila=dataset.row_id,
        texto=column,
        fecha=as_date(column),
    )
    status_expr = f"""CASE
        WHEN texto IS NULL THEN 'nula'
        WHEN fecha IS NULL THEN 'ilegible'
        WHEN fecha < {literal(MIN_PLAUSIBLE_DATE)} THEN 'antigua'
        WHEN fecha > {latest_plausible_day(as_of)} THEN 'futura'
        ELSE 'valida'
    END"""
    return parsed.select("*", *named_columns(estado=status_expr))


def filter_rejected_dates(validation_results: DataFrame) -> DataFrame:
    """Return the rows whose date is unparseable or out of range."""
    return validation_results.filter("estado NOT IN ('nula', 'valida')")


def summarize_date_validation(validation_results: DataFrame) -> DataFrame:
    """Return the row count and date range per table and validation status."""
    return validation_results.groupBy("tabla", "estado").agg(
        *named_columns(n="count(*)", primera="min(fecha)", ultima="max(fecha)")
    )


def nullify_invalid_dates(
    raw: DataFrame, column: str, as_of: date = AS_OF
) -> DataFrame:
    """Set ``column`` to null where it does not parse to a plausible date, keeping all rows."""
    valid_date_expr = f"nvl2({plausible(as_date(column), as_of)}, {column}, NULL)"
    return raw.withColumn(column, expr(valid_date_expr))
