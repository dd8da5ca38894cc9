"""Cleaning rules and table builder for contracts from the current platform."""

from pyspark.sql import DataFrame

from veedor.core.cleaning import CleaningSpec
from veedor.core.masters import with_buyer_name, with_supplier_name
from veedor.functions.identity import canonical_document, canonical_nit, supplier_key
from veedor.functions.procurement import is_atypical
from veedor.functions.published import (
    as_amount,
    as_boolean,
    as_date,
    as_integer,
    cleaned,
    notice_uid,
)
from veedor.sources import datasets

# View that excludes contracts flagged as duplicates of a record from another source.
UNIQUE_CONTRACTS_VIEW = "contratos_unicos"
IS_UNIQUE = "duplicado_de IS NULL"

_CANONICAL_DOCUMENT = canonical_document("tipodocproveedor", "documento_proveedor")
_AMOUNT_COLUMNS = (
    "valor_del_contrato",
    "valor_pagado",
    "valor_facturado",
    "valor_pendiente_de_ejecucion",
)

# Clean table columns in output order, excluding the trailing buyer and supplier names.
_FACT_COLUMNS = tuple("""
    fuente id_contrato proceso_de_compra notice_uid referencia_del_contrato estado_contrato
    nit_entidad codigo_entidad departamento ciudad orden sector rama entidad_centralizada
    tipo_documento_contratista documento_contratista contratista_resuelto contratista_key
    codigo_proveedor es_grupo es_pyme tipo_de_contrato modalidad_de_contratacion
    justificacion_modalidad codigo_de_categoria_principal descripcion_del_proceso
    objeto_del_contrato fecha_de_firma fecha_de_inicio fecha_de_fin ultima_actualizacion
    valor_del_contrato valor_pagado valor_facturado valor_pendiente_de_ejecucion valor_atipico
    dias_adicionados nombre_representante_legal tipo_identificacion_representante_legal
    identificacion_representante_legal nombre_supervisor tipo_documento_supervisor
    documento_supervisor origen_de_los_recursos destino_gasto urlproceso duplicado_de
    """.split())

_SOURCE_RULES = {
    "fuente": "'II'",
    "duplicado_de": "CAST(NULL AS STRING)",
    "notice_uid": notice_uid("urlproceso"),
    "justificacion_modalidad": "justificacion_modalidad_de",
}
_PARTY_RULES = {
    "nit_entidad": canonical_nit("nit_entidad"),
    "nombre_entidad": "trim(nombre_entidad)",
    "contratista_key": supplier_key("tipodocproveedor", "documento_proveedor"),
    "contratista_resuelto": f"{_CANONICAL_DOCUMENT} IS NOT NULL",
    "documento_contratista": _CANONICAL_DOCUMENT,
    "tipo_documento_contratista": cleaned("tipodocproveedor"),
    "nombre_contratista": cleaned("proveedor_adjudicado"),
    "es_grupo": as_boolean("es_grupo"),
    "es_pyme": as_boolean("es_pyme"),
    "nombre_representante_legal": cleaned("nombre_representante_legal"),
    "tipo_identificacion_representante_legal": cleaned(
        "tipo_de_identificaci_n_representante"
    ),
    "identificacion_representante_legal": cleaned("identificaci_n_representante_legal"),
    "nombre_supervisor": cleaned("nombre_supervisor"),
    "tipo_documento_supervisor": cleaned("tipo_de_documento_supervisor"),
    "documento_supervisor": cleaned("n_mero_de_documento_supervisor"),
}
_TERM_RULES = {
    "fecha_de_firma": as_date("fecha_de_firma"),
    "fecha_de_inicio": as_date("fecha_de_inicio_del_contrato"),
    "fecha_de_fin": as_date("fecha_de_fin_del_contrato"),
    "ultima_actualizacion": as_date("ultima_actualizacion"),
    "dias_adicionados": as_integer("dias_adicionados"),
    "valor_atipico": is_atypical(as_amount("valor_del_contrato")),
    **{name: as_amount(name) for name in _AMOUNT_COLUMNS},
}

CONTRACT_CLEANING = CleaningSpec(
    datasets.CONTRACTS,
    columns=(*_FACT_COLUMNS, "nombre_entidad", "nombre_contratista"),
    rules=_SOURCE_RULES | _PARTY_RULES | _TERM_RULES,
)


def build_contract_table(
    contracts: DataFrame, buyers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Enrich full clean contract rows with canonical names from the buyer and supplier masters."""
    return with_supplier_name(with_buyer_name(contracts, buyers), suppliers).selectExpr(
        *_FACT_COLUMNS,
        "nombre_entidad",
        "nombre_entidad_canonico",
        "nombre_contratista",
        "nombre_contratista_canonico",
    )
