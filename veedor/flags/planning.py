"""Detection of contract spend not covered by a procurement plan."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns, ratio, total, total_or_zero
from veedor.functions.procurement import is_priced
from veedor.functions.published import list_items
from veedor.metrics.indicators import KEYS
from veedor.operators.joins import lookup_join, mark_present

# Cleaned contract columns required to match contracts to plan lines.
INPUTS = (
    "nit_entidad",
    "notice_uid",
    "codigo_de_categoria_principal",
    "fecha_de_firma",
    "valor_del_contrato",
)

_PURCHASE_KEYS = (*KEYS, "codigo_de_categoria_principal")


def _summarize_expected_amounts(plan_lines: DataFrame) -> DataFrame:
    """Summarize the expected amounts of plan lines with no notice, by buyer, year and category.

    Only the minimum and maximum of each log2 bucket are kept, which bounds the array size
    regardless of the number of lines. Matching remains exact: a contract matches amounts from half
    to twice its value, a range too wide to fit inside one bucket, so if it contains any amount in
    a bucket, it also contains that bucket's minimum or maximum.
    """
    categories = (
        f"explode({list_items('categorias_unspsc')}) AS codigo_de_categoria_principal"
    )
    return (
        plan_lines.filter(
            f"size({list_items('procesos_relacionados')}) = 0 AND valor_total_esperado > 0"
        )
        .selectExpr(*KEYS, "valor_total_esperado", categories)
        .groupBy(
            *_PURCHASE_KEYS, *named_columns(octave="floor(log2(valor_total_esperado))")
        )
        .agg(
            *named_columns(
                ends="array(min(valor_total_esperado), max(valor_total_esperado))"
            )
        )
        .groupBy(*_PURCHASE_KEYS)
        .agg(*named_columns(expected="flatten(collect_list(ends))"))
    )


def compute_unplanned_spend(contracts: DataFrame, plan_lines: DataFrame) -> DataFrame:
    """Compute the share of each buyer-year's contract value not covered by its latest plan.

    A plan line matches contracts by the notices it lists or, if it lists none, by category and
    similar amount. ``plan_lines`` is read three times.
    """
    eligible_contracts = (
        contracts.filter(is_priced("valor_del_contrato"))
        .selectExpr("*", "year(fecha_de_firma) AS anio")
        .dropna(subset=KEYS)
    )
    notices = f"explode({list_items('procesos_relacionados')}) AS notice_uid"
    with_notice_flag = mark_present(
        eligible_contracts, plan_lines.selectExpr(*KEYS, notices), "announced"
    )
    is_similar_amount = (
        "line -> 2 * line >= valor_del_contrato AND line <= 2 * valor_del_contrato"
    )
    is_unplanned = f"(announced OR exists(expected, {is_similar_amount})) IS NOT TRUE"
    spend = (
        lookup_join(
            with_notice_flag, _summarize_expected_amounts(plan_lines), _PURCHASE_KEYS
        )
        .groupBy(*KEYS)
        .agg(
            *named_columns(
                valor_contratado=total("valor_del_contrato"),
                valor_sin_plan=total_or_zero("valor_del_contrato", is_unplanned),
            )
        )
    )
    plan_totals = plan_lines.groupBy(*KEYS).agg(
        *named_columns(n_lines="count(*)", valor_planeado=total("valor_total_esperado"))
    )
    return lookup_join(spend, plan_totals, KEYS).select(
        *spend.columns,
        *named_columns(
            share_sin_plan=ratio("valor_sin_plan", "valor_contratado"),
            tiene_plan="n_lines IS NOT NULL",
            valor_planeado="valor_planeado",
            ratio_ejecucion=ratio("valor_contratado", "valor_planeado"),
        ),
    )
