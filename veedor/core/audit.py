"""Audit tables that map each distinct raw value to the output of the cleaning rules."""

from pyspark.sql import DataFrame

from veedor.core.contracts import CONTRACT_CLEANING
from veedor.functions.expressions import named_columns
from veedor.functions.identity import canonical_nit, check_digit
from veedor.functions.published import (
    as_amount,
    as_boolean,
    as_date,
    as_integer,
    cleaned,
)
from veedor.operators.rows import derive

AUDITED_COLUMNS = (
    "fecha_de_firma",
    "valor_del_contrato",
    "dias_adicionados",
    "es_pyme",
)


def audit_value_parsing(
    raw_df: DataFrame, columns: tuple[str, ...] = AUDITED_COLUMNS
) -> DataFrame:
    """Return each distinct raw value in the columns with its count and the output of each parser."""
    return (
        raw_df.selectExpr(f"explode(array({', '.join(columns)})) AS raw_text")
        .filter("raw_text IS NOT NULL")
        .groupBy("raw_text")
        .agg(
            *named_columns(
                n="count(*)",
                cleaned=cleaned("raw_text"),
                as_boolean=as_boolean("raw_text"),
                as_date=as_date("raw_text"),
                as_amount=as_amount("raw_text"),
                as_integer=as_integer("raw_text"),
            )
        )
    )


def audit_buyer_nits(raw_contracts: DataFrame, raw_tenders: DataFrame) -> DataFrame:
    """Return each raw buyer tax ID (NIT) with its canonical form and that form's check digit."""
    raw_nits = raw_contracts.select("nit_entidad").union(
        raw_tenders.select("nit_entidad")
    )
    check_digit_expr = f"IF(length(nit) = 9, {check_digit('nit')}, NULL)"
    return (
        derive(
            raw_nits.dropna(), raw_nit="nit_entidad", nit=canonical_nit("nit_entidad")
        )
        .groupBy("raw_nit", "nit")
        .agg(*named_columns(check_digit=check_digit_expr, n_rows="count(*)"))
    )


def audit_supplier_resolution(raw_contracts: DataFrame) -> DataFrame:
    """Return each raw (document type, document number) pair with the supplier it resolves to."""
    resolved = CONTRACT_CLEANING.typed(
        raw_contracts,
        "tipodocproveedor",
        "documento_proveedor",
        "tipo_documento_contratista",
        "documento_contratista",
        "contratista_resuelto",
        "contratista_key",
    )
    return resolved.groupBy(resolved.columns).agg(*named_columns(n_rows="count(*)"))
