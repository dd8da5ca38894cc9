"""Clean legacy platform contracts and union them with those from the current platform."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from veedor.core.cleaning import CleaningSpec
from veedor.functions.expressions import named_columns, is_in
from veedor.functions.identity import (
    canonical_document,
    canonical_nit,
    is_company,
    supplier_key,
)
from veedor.functions.procurement import is_atypical, plausible
from veedor.functions.published import as_amount, as_date, as_integer, cleaned
from veedor.operators.joins import broadcast_if_fits
from veedor.operators.rows import derive, union_all
from veedor.operators.staging import materialize
from veedor.sources import datasets

# Statuses that identify a legacy record as a signed contract rather than just a tender.
SIGNED_STATES = ("Celebrado", "Liquidado", "Terminado sin liquidar")
_IS_SIGNED = is_in("estado_del_proceso", SIGNED_STATES)

_SUPPLIER_ID_COLUMNS = (
    "tipo_identifi_del_contratista",
    "identificacion_del_contratista",
)
_RULES = {
    "uid": "uid",
    "numero_de_constancia": "numero_de_constancia",
    "nit_entidad": canonical_nit("nit_de_la_entidad"),
    "tipo_documento_contratista": cleaned("tipo_identifi_del_contratista"),
    "documento_contratista": canonical_document(*_SUPPLIER_ID_COLUMNS),
    "contratista_key": supplier_key(*_SUPPLIER_ID_COLUMNS),
    "modalidad_de_contratacion": "modalidad_de_contratacion",
    "tipo_de_contrato": "tipo_de_contrato",
    "fecha_de_firma": plausible(as_date("fecha_de_firma_del_contrato")),
    "fecha_de_cargue": plausible(as_date("fecha_de_cargue")),
    "valor_del_contrato": as_amount("cuantia_contrato"),
    "valor_adiciones": as_amount("valor_total_de_adiciones"),
    "valor_atipico": is_atypical(as_amount("cuantia_contrato")),
}

# Excluded from the clean table by default; jobs can request these columns by name.
_TERM_RULES = {
    "fecha_de_inicio": plausible(as_date("fecha_ini_ejec_contrato")),
    "fecha_de_fin": plausible(as_date("fecha_fin_ejec_contrato")),
    "dias_adicionados": as_integer("tiempo_adiciones_en_dias"),
    "meses_adicionados": as_integer("tiempo_adiciones_en_meses"),
}

# Additional columns in the current platform's clean schema that legacy data can populate.
_UNIFIED_RULES = {
    "fuente": "'I'",
    "id_contrato": "uid",
    "estado_contrato": "estado_del_proceso",
    "nombre_entidad": "trim(nombre_entidad)",
    "departamento": "departamento_entidad",
    "ciudad": "municipio_entidad",
    "orden": "orden_entidad",
    "nombre_contratista": cleaned("nom_razon_social_contratista"),
    "contratista_resuelto": f"{canonical_document(*_SUPPLIER_ID_COLUMNS)} IS NOT NULL",
    "identificacion_representante_legal": cleaned("identific_representante_legal"),
    "objeto_del_contrato": "detalle_del_objeto_a_contratar",
}
LEGACY_CLEANING = CleaningSpec(
    datasets.LEGACY, tuple(_RULES), _RULES | _TERM_RULES | _UNIFIED_RULES
)


def legacy_contracts(raw_legacy: DataFrame, *columns: str) -> DataFrame:
    """Return the requested clean columns (all by default) for signed legacy contracts."""
    return LEGACY_CLEANING.clean(raw_legacy.filter(_IS_SIGNED), *columns)


def find_cross_platform_duplicates(
    raw_bridge: DataFrame, contract_ids: DataFrame
) -> DataFrame:
    """Map legacy record numbers to the current platform contracts they duplicate.

    The bridge dataset contains rows from both platforms but does not link them. Rows match on
    buyer, supplier document, signing date and a positive amount. Each join key is reduced to its
    smallest known contract ID before the join, so duplicate keys cannot cause fan-out.
    """
    join_keys = {
        "buyer": canonical_nit("nit_de_la_entidad"),
        "document": canonical_document(
            "tipo_documento_proveedor", "documento_proveedor"
        ),
        "signed": as_date("fecha_de_firma_del_contrato"),
        "amount": as_amount("valor_contrato"),
    }

    def select_platform_records(origin: str, id_column: str) -> DataFrame:
        platform_df = raw_bridge.filter(f"origen = '{origin}'")
        keyed_df = derive(
            platform_df, **{id_column: "numero_del_contrato"}, **join_keys
        )
        return keyed_df.dropna().filter("amount > 0")

    # Force a sort-merge join to avoid a broadcast: the IDs are much larger in memory than on disk.
    known_ids = contract_ids.select("id_contrato").hint("merge")
    current_contracts = (
        select_platform_records("II", "id_contrato")
        .join(known_ids, "id_contrato", "semi")
        .groupBy(*join_keys)
        .agg(*named_columns(duplicado_de="min(id_contrato)"))
    )
    return (
        select_platform_records("I", "numero_de_constancia")
        .join(current_contracts.hint("merge"), list(join_keys))
        .groupBy("numero_de_constancia")
        .agg(*named_columns(duplicado_de="min(duplicado_de)"))
    )


def unify_platforms(
    contracts: DataFrame,
    raw_legacy: DataFrame,
    matches: DataFrame,
    stage: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Union both platforms in the ``contracts`` schema, flagging cross-platform duplicates.

    Flagged rows are kept. ``stage`` materializes the positions of exact legacy duplicates, so
    legacy rows are copied without a shuffle as long as the stored ``matches`` fit in memory.
    """
    join_key = "numero_de_constancia"
    shared_columns = [
        name for name in contracts.columns if name in LEGACY_CLEANING.rules
    ]
    deduplicated = LEGACY_CLEANING.without_repeats(raw_legacy.filter(_IS_SIGNED), stage)
    match_lookup = broadcast_if_fits(
        matches, f"octet_length({join_key} || duplicado_de)"
    )
    flagged = LEGACY_CLEANING.typed(deduplicated, join_key, *shared_columns).join(
        match_lookup, join_key, "left"
    )
    return union_all([contracts, flagged.drop(join_key)])


def with_common_supplier_key(contracts: DataFrame) -> DataFrame:
    """Normalize company supplier keys, since the platforms label the tax ID type differently."""
    is_company_expr = is_company("tipo_documento_contratista")
    key_expr = (
        f"IF({is_company_expr}, 'NIT:' || documento_contratista, contratista_key)"
    )
    return contracts.withColumn("contratista_key", expr(key_expr))
