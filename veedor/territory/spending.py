"""Spending by department, buyer, procedure type and supplier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from veedor.functions.expressions import (
    named_columns,
    is_in,
    ratio,
    total,
    total_or_zero,
)
from veedor.functions.procurement import AMOUNT_CAP, IS_DIRECT
from veedor.operators.joins import lookup_join, full_outer_join_all
from veedor.operators.ordering import top_n_per_group
from veedor.operators.rows import unpivot_expr
from veedor.operators.staging import materialize
from veedor.territory.scope import (
    CANDIDATE_DEPARTMENTS,
    DEFAULT_START_DATE,
    contested_tenders,
    select_recent_contracts,
)
from veedor.territory.single_bids import SINGLE_BID_AGGREGATIONS

TOP_N_DEPARTMENTS = 14
TOP_N_SUPPLIERS = 5


def compare_departments(
    raw_contracts: DataFrame,
    raw_tenders: DataFrame,
    since: date = DEFAULT_START_DATE,
    cap: int = AMOUNT_CAP,
) -> DataFrame:
    """Compute spend, direct-award share, missing-data counts and single-bid rates per department.

    Spend and direct-award share include only amounts below ``cap``.
    """
    total_spend = total_or_zero("amount", f"amount < {cap}")
    direct_spend = total_or_zero("amount", f"amount < {cap} AND {IS_DIRECT}")
    contract_metrics = (
        select_recent_contracts(
            raw_contracts, since, "modalidad_de_contratacion", "documento_proveedor"
        )
        .groupBy("departamento")
        .agg(
            *named_columns(
                n_contratos="count(*)",
                valor=total_spend,
                share_directa=ratio(direct_spend, total_spend),
                n_no_definido="count_if(documento_proveedor = 'No Definido')",
                n_valor_cero="count_if(amount = 0)",
            )
        )
    )
    competitive_tenders = contested_tenders(raw_tenders, since)
    tender_metrics = competitive_tenders.groupBy("departamento").agg(
        *named_columns(**SINGLE_BID_AGGREGATIONS)
    )
    comparison = full_outer_join_all(
        [contract_metrics, tender_metrics], ["departamento"]
    )
    return comparison.fillna(
        0, [name for name in comparison.columns if not name.startswith("share")]
    )


def compute_modality_mix(
    raw_contracts: DataFrame, since: date = DEFAULT_START_DATE
) -> DataFrame:
    """Compute contract count and uncapped value per department and procedure type."""
    return (
        select_recent_contracts(
            raw_contracts, since, "modalidad_de_contratacion AS modalidad"
        )
        .groupBy("departamento", "modalidad")
        .agg(*named_columns(n="count(*)", valor=total("amount")))
    )


def rank_top_suppliers(
    raw_contracts: DataFrame,
    since: date = DEFAULT_START_DATE,
    cap: int = AMOUNT_CAP,
    num_departments: int = TOP_N_DEPARTMENTS,
    num_suppliers: int = TOP_N_SUPPLIERS,
) -> DataFrame:
    """Rank the top suppliers in the highest-spending departments, with and without the cap.

    A single mistyped amount can dominate a ranking; comparing the variants shows where it does.
    """
    supplier_columns = ("documento_proveedor", "proveedor_adjudicado")

    def build_totals_expr(condition: str) -> str:
        return f"struct({total_or_zero('amount', condition)} AS valor, count_if({condition}) AS n)"

    variants = {
        "sin_tope": build_totals_expr("true"),
        "con_tope": build_totals_expr(f"amount < {cap}"),
    }
    supplier_totals = materialize(
        select_recent_contracts(raw_contracts, since, *supplier_columns)
        .groupBy("departamento", *supplier_columns)
        .agg(*named_columns(**variants))
    )
    department_spend = supplier_totals.groupBy("departamento").agg(
        *named_columns(spend="sum(sin_tope.valor)")
    )
    top_departments = top_n_per_group(
        department_spend,
        [],
        "spend DESC, departamento",
        num_departments,
        "puesto_departamento",
    )

    group_keys = ["variante", "departamento"]
    identified_suppliers = (
        supplier_totals.filter("documento_proveedor <> 'No Definido'")
        .selectExpr(
            "*", unpivot_expr({name: name for name in variants}, "variante", "sums")
        )
        .select(*group_keys, *supplier_columns, "sums.*")
        .filter("n > 0")
    )
    group_totals = identified_suppliers.groupBy(*group_keys).agg(
        *named_columns(
            valor_total=total("valor"),
            n_proveedores="count(DISTINCT documento_proveedor)",
        )
    )
    order_by = "valor DESC, documento_proveedor, proveedor_adjudicado NULLS LAST"
    top_suppliers = top_n_per_group(
        identified_suppliers, group_keys, order_by, num_suppliers, "puesto"
    ).join(group_totals, group_keys)
    return lookup_join(top_suppliers, top_departments, "departamento", "inner").select(
        *group_keys,
        "puesto_departamento",
        "puesto",
        *supplier_columns,
        "valor",
        "n",
        "valor_total",
        "n_proveedores",
    )


def aggregate_direct_awards_by_buyer(
    raw_contracts: DataFrame,
    candidates: Sequence[str] = CANDIDATE_DEPARTMENTS,
    since: date = DEFAULT_START_DATE,
    cap: int = AMOUNT_CAP,
) -> DataFrame:
    """Compare direct awards with all contracts per buyer name in the candidate departments."""
    candidate_contracts = raw_contracts.filter(is_in("departamento", candidates))
    direct_spend = total_or_zero("amount", IS_DIRECT)
    return (
        select_recent_contracts(
            candidate_contracts, since, "nombre_entidad", "modalidad_de_contratacion"
        )
        .filter(f"amount < {cap}")
        .groupBy("departamento", "nombre_entidad")
        .agg(
            *named_columns(
                n="count(*)",
                valor=total("amount"),
                n_directa=f"count_if({IS_DIRECT})",
                valor_directa=direct_spend,
                share_directa=ratio(direct_spend, total("amount")),
            )
        )
    )
