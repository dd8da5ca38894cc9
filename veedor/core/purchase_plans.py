"""Annual purchase plans. Each version is a full snapshot of the plan's line items."""

from pyspark.sql import DataFrame

from veedor.functions.expressions import named_columns
from veedor.functions.identity import canonical_nit
from veedor.functions.published import as_amount, as_integer
from veedor.operators.joins import lookup_join
from veedor.operators.rows import derive


def get_latest_plan_lines(raw_plans: DataFrame) -> DataFrame:
    """Return the distinct line items of the latest plan version for each buyer and year."""
    version_keys = {
        "nit_entidad": canonical_nit("nit_entidad"),
        "anio": as_integer("annio"),
        "version": as_integer("version_del_paa"),
    }
    latest_versions = (
        derive(raw_plans, **version_keys)
        .groupBy("nit_entidad", "anio")
        .agg(*named_columns(version="max(version)"))
    )
    plan_lines = derive(
        raw_plans,
        **version_keys,
        id_linea="id_linea",
        categorias_unspsc="categorias_unspsc",
        valor_total_esperado=as_amount("valor_total_esperado"),
        procesos_relacionados="procesos_relacionados",
    )
    return lookup_join(
        plan_lines, latest_versions, list(version_keys), "inner"
    ).distinct()
