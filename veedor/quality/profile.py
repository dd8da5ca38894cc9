"""Data profiling for the raw tables. All rows are counted, including duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, is_in, rounded_ratio
from veedor.functions.identity import digits
from veedor.functions.published import (
    PLACEHOLDERS,
    as_date,
    as_decimal,
    is_placeholder,
    notice_uid,
)
from veedor.operators.rows import derive, fingerprint, unpivot_expr
from veedor.sources.datasets import Dataset
from veedor.sources.literals import create_local_dataframe


def _not_all_digits(column: str) -> str:
    return rf"{column} NOT RLIKE r'^[0-9]+\z'"


_HAS_NOTICE = f"{notice_uid('urlproceso')} IS NOT NULL"
_HAS_PLACEHOLDER_DOCUMENT = is_in("documento_proveedor", filter(None, PLACEHOLDERS))

# Conditions on raw contracts, where ``amount`` and ``start`` are the parsed amount and start date.
CONTRACT_CHECKS = {
    "nit_over_9_digits": f"length({digits('nit_entidad')}) > 9",
    "nit_non_numeric": _not_all_digits("nit_entidad"),
    "doc_non_numeric": _not_all_digits("documento_proveedor"),
    "doc_placeholder": f"{_HAS_PLACEHOLDER_DOCUMENT} IS NOT FALSE",
    "firma_unparseable": f"fecha_de_firma IS NOT NULL AND {as_date('fecha_de_firma')} IS NULL",
    "inicio_out_of_range": "start NOT BETWEEN DATE '1990-01-01' AND DATE '2046-01-01'",
    "valor_unparseable": "amount IS NULL",
    "valor_zero": "amount = 0",
    "valor_negative": "amount < 0",
    "valor_over_1e12": f"amount > {10**12}",
    "contratos_notice_uid": _HAS_NOTICE,
    "id_contrato_format": "startswith(id_contrato, 'CO1.PCCNTR.')",
    "proceso_format": "startswith(proceso_de_compra, 'CO1.BDOS.')",
}
TENDER_CHECKS = {"procesos_notice_uid": _HAS_NOTICE}


def count_check_matches(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Compute the count and percentage of rows matching each check in a single pass."""
    counts = {name: f"count_if({condition})" for name, condition in checks.items()}
    return (
        df.agg(*named_columns(**counts, total="count(*)"))
        .selectExpr(
            unpivot_expr({name: name for name in checks}, "check_name", "n"), "total"
        )
        .selectExpr("*", f"{rounded_ratio('100 * n', 'total', 2)} AS pct")
    )


def run_quality_checks(raw_contracts: DataFrame, raw_tenders: DataFrame) -> DataFrame:
    """Run checks on ID formats, placeholders, dates, amounts and join keys in the raw tables."""
    contracts = derive(
        raw_contracts,
        "id_contrato",
        "proceso_de_compra",
        "nit_entidad",
        "documento_proveedor",
        "fecha_de_firma",
        "urlproceso",
        start=as_date("fecha_de_inicio_del_contrato"),
        amount=as_decimal("valor_del_contrato", 38, 2),
    )
    return count_check_matches(contracts, CONTRACT_CHECKS).union(
        count_check_matches(raw_tenders, TENDER_CHECKS)
    )


def profile_column_completeness(dataset: Dataset, raw: DataFrame) -> DataFrame:
    """Count total, non-null and placeholder values for each source column.

    Values are exploded and grouped by column position, because three aggregates for each of about
    80 columns would be too wide for Spark's code generation.
    """
    counts = {
        "n_filas": "count(*)",
        "n_no_nulos": "count(cell)",
        "n_no_definido": "count_if(cell = 'No Definido')",
        "n_placeholder": f"count_if({is_placeholder('cell')})",
    }
    cells = raw.selectExpr(
        f"posexplode(array({', '.join(dataset.published)})) AS (place, cell)"
    )
    columns = create_local_dataframe(
        raw.sparkSession, enumerate(dataset.published), "place INT, columna STRING"
    )
    return columns.join(
        cells.groupBy("place").agg(*named_columns(**counts)), "place", "left"
    ).selectExpr(
        f"'raw_{dataset.name}' AS tabla",
        "columna",
        *(f"coalesce({name}, 0) AS {name}" for name in counts),
    )


def compute_contract_histograms(raw_contracts: DataFrame) -> DataFrame:
    """Count raw contracts by signature year and by number of digits in the buyer's tax ID."""
    bucket_exprs = {
        "anio_firma": f"year({as_date('fecha_de_firma')})",
        "digitos_nit": f"length({digits('nit_entidad')})",
    }
    unpivoted = raw_contracts.selectExpr(unpivot_expr(bucket_exprs, "perfil", "valor"))
    return unpivoted.groupBy("perfil", "valor").agg(*named_columns(n="count(*)"))


def profile_duplicate_keys(dataset: Dataset, raw: DataFrame) -> DataFrame:
    """Find duplicate natural keys and whether their rows are identical or distinct versions."""
    fingerprint_columns = fingerprint(dataset.published)
    return (
        raw.dropna(subset=dataset.natural_key)
        .select(*named_columns(llave=dataset.natural_key, **fingerprint_columns))
        .groupBy("llave", *fingerprint_columns)
        .agg(*named_columns(copies="count(*)"))
        .groupBy("llave")
        .agg(
            *named_columns(
                n_filas="sum(copies)",
                n_versiones="count(*)",
                solo_repetidas="count(*) = 1",
            )
        )
        .filter("n_filas > 1")
        .selectExpr(f"'raw_{dataset.name}' AS tabla", "*")
    )
