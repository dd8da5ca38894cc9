"""Spend concentration by beneficiary and over multi-year windows.

A firm that wins through a new consortium each time looks like many small suppliers, and one large
project can inflate a single year's concentration. These views correct for both.
"""

from pyspark.sql import DataFrame

from veedor.functions.expressions import (
    herfindahl_index,
    literal,
    named_columns,
    ratio,
    total,
    total_or_zero,
)
from veedor.functions.procurement import is_priced
from veedor.metrics.calibration import FLOAT_TOLERANCE, NORMATIVE, Floors
from veedor.metrics.indicators import KEYS, supplier_concentration
from veedor.metrics.supplier_share import PERIOD_MONTHS, trailing_sums
from veedor.operators.joins import lookup_join
from veedor.operators.ordering import trailing_months

# Cleaned contract columns required to allocate spend to consortium members.
INPUTS = (
    "nit_entidad",
    "codigo_proveedor",
    "documento_contratista",
    "fecha_de_firma",
    "valor_del_contrato",
)
ROLLING_YEARS = 3

_IS_ELIGIBLE = f"nit_entidad IS NOT NULL AND {is_priced('valor_del_contrato')}"
_SIGNING_MONTH = "trunc(fecha_de_firma, 'MONTH')"


def _allocate_to_members(spend: DataFrame, members: DataFrame) -> DataFrame:
    member_shares = members.selectExpr(
        "codigo_grupo AS codigo_proveedor", "codigo_participante", "nit", "peso"
    )
    return lookup_join(spend, member_shares, "codigo_proveedor").select(
        *spend.columns,
        "codigo_participante",
        "peso",
        *named_columns(
            beneficiario="nvl2(codigo_participante, nit, documento_contratista)",
            valor_recibido="valor_del_contrato * coalesce(peso, 1)",
        ),
    )


def allocate_contracts_to_members(
    contracts: DataFrame, members: DataFrame
) -> DataFrame:
    """Allocate each priced contract's value to consortium members, with one row per member.

    Contracts with any other supplier keep a single row.
    """
    return _allocate_to_members(contracts.filter(_IS_ELIGIBLE), members)


def compute_monthly_spend(contracts: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate spend by buyer, month and beneficiary, received directly or through consortia.

    Contracts are pre-aggregated by supplier to limit fan-out in the join to consortium members.
    """
    supplier_spend = (
        contracts.filter(_IS_ELIGIBLE)
        .groupBy(
            "nit_entidad",
            *named_columns(mes=_SIGNING_MONTH),
            "codigo_proveedor",
            "documento_contratista",
        )
        .agg(*named_columns(valor_del_contrato=total("valor_del_contrato")))
    )
    return (
        _allocate_to_members(supplier_spend, members)
        .filter("valor_recibido > 0")
        .groupBy("nit_entidad", "mes", "beneficiario")
        .agg(
            *named_columns(
                valor_propio=total_or_zero("valor_del_contrato", "peso IS NULL"),
                valor_por_grupos="sum(nvl2(peso, valor_recibido, 0))",
            )
        )
        .selectExpr("*", "valor_propio + valor_por_grupos AS valor")
    )


def compute_trailing_shares(contracts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each beneficiary's share of a buyer's spend over the trailing twelve months."""
    partition_keys = ["nit_entidad", "beneficiario"]
    window = trailing_months(partition_keys, "mes", PERIOD_MONTHS)
    beneficiary_totals = (
        compute_monthly_spend(contracts, members)
        .dropna(subset=["mes", "beneficiario"])
        .select(
            *partition_keys, "mes", *named_columns(valor_12m=f"sum(valor) {window}")
        )
    )
    buyer_totals = trailing_sums(
        contracts.filter(_IS_ELIGIBLE),
        ["nit_entidad"],
        spend="sum(valor_del_contrato)",
        n_contratos_entidad_12m="count(*)",
    )
    has_min_sample = f"n_contratos_entidad_12m >= {Floors().contracts}"
    is_dominant = (
        f"share > {literal(NORMATIVE['rf05_share_outlier'] + FLOAT_TOLERANCE)}"
    )
    return lookup_join(beneficiary_totals, buyer_totals, ["nit_entidad", "mes"]).select(
        *beneficiary_totals.columns,
        *named_columns(share=ratio("valor_12m", "spend")),
        "n_contratos_entidad_12m",
        *named_columns(rf05_flag=f"IF({has_min_sample}, {is_dominant}, NULL)"),
    )


def compute_yearly_concentration(contracts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each buyer-year's Herfindahl-Hirschman index (HHI) by beneficiary and by supplier."""
    by_beneficiary = (
        compute_monthly_spend(contracts, members)
        .filter("beneficiario IS NOT NULL")
        .groupBy("nit_entidad", *named_columns(anio="year(mes)"), "beneficiario")
        .agg(*named_columns(received="sum(valor)"))
        .groupBy(*KEYS)
        .agg(
            *named_columns(
                hhi_miembros=herfindahl_index("received"), n_beneficiarios="count(*)"
            )
        )
    )
    by_supplier = supplier_concentration(contracts).selectExpr(
        *KEYS, "rf06_hhi AS hhi_sin_desagregar"
    )
    return lookup_join(by_beneficiary, by_supplier, KEYS, null_safe=True)


def compute_rolling_concentration(
    contracts: DataFrame, years: int = ROLLING_YEARS
) -> DataFrame:
    """Compute each buyer-year's supplier HHI over the ``years`` calendar years ending in that year."""
    return (
        contracts.filter(_IS_ELIGIBLE)
        .dropna(subset=["contratista_key", "fecha_de_firma"])
        .selectExpr("*", f"explode(sequence(0, {years - 1})) AS age")
        .groupBy(
            "nit_entidad",
            *named_columns(anio="year(fecha_de_firma) + age"),
            "contratista_key",
        )
        .agg(*named_columns(spend=total("valor_del_contrato"), age="min(age)"))
        .groupBy(*KEYS)
        .agg(
            *named_columns(
                valor_3a=total("spend"),
                n_contratistas_3a="count(*)",
                hhi_3a=herfindahl_index("spend"),
                age="min(age)",
            )
        )
        .filter("age = 0")
        .drop("age")
    )
