"""Cleaning rules for tenders from the current platform, whether or not they were awarded."""

from veedor.core.cleaning import CleaningSpec
from veedor.functions.identity import canonical_nit, digits
from veedor.functions.published import (
    as_amount,
    as_boolean,
    as_date,
    as_integer,
    cleaned,
    notice_uid,
)
from veedor.sources import datasets

# Clean table columns in output order, excluding the trailing canonical buyer name.
_COLUMNS = tuple("""
    id_del_proceso referencia_del_proceso notice_uid nit_entidad codigo_entidad codigo_pci
    departamento_entidad ciudad_entidad ordenentidad fase estado_del_procedimiento
    estado_de_apertura_del_proceso estado_resumen nombre_del_procedimiento
    descripcion_del_procedimiento modalidad_de_contratacion justificacion_modalidad
    tipo_de_contrato subtipo_de_contrato codigo_principal_de_categoria precio_base duracion
    unidad_de_duracion fecha_de_publicacion fecha_de_ultima_publicacion
    fecha_de_recepcion_de_respuestas fecha_adjudicacion adjudicado id_adjudicacion
    valor_total_adjudicacion proveedores_invitados proveedores_con_invitacion
    proveedores_que_manifestaron respuestas_al_procedimiento respuestas_externas
    conteo_de_respuestas_a_ofertas proveedores_unicos_con numero_de_lotes visualizaciones
    nombre_del_proveedor documento_proveedor_adjudicado codigoproveedor departamento_proveedor
    ciudad_proveedor urlproceso entidad
    """.split())
_COUNT_COLUMNS = """
    duracion proveedores_invitados proveedores_con_invitacion proveedores_que_manifestaron
    respuestas_al_procedimiento respuestas_externas conteo_de_respuestas_a_ofertas
    proveedores_unicos_con numero_de_lotes
    """.split()


def _normalize_untyped_document(column: str) -> str:
    """Normalize the awarded supplier's ID, keeping any check digit as its type is not published."""
    cleaned_expr = cleaned(column)
    return f"IF({column} RLIKE '[0-9]', {digits(cleaned_expr)}, {cleaned_expr})"


_NOTICE_RULES = {
    "notice_uid": notice_uid("urlproceso"),
    "nit_entidad": canonical_nit("nit_entidad"),
    "entidad": "trim(entidad)",
    "descripcion_del_procedimiento": "descripci_n_del_procedimiento",
    "justificacion_modalidad": "justificaci_n_modalidad_de",
    "precio_base": as_amount("precio_base"),
    "fecha_de_publicacion": as_date("fecha_de_publicacion_del"),
    "fecha_de_ultima_publicacion": as_date("fecha_de_ultima_publicaci"),
    "fecha_de_recepcion_de_respuestas": as_date("fecha_de_recepcion_de"),
    "visualizaciones": as_integer("visualizaciones_del"),
    **{name: as_integer(name) for name in _COUNT_COLUMNS},
}
_AWARD_RULES = {
    "adjudicado": as_boolean("adjudicado"),
    "id_adjudicacion": cleaned("id_adjudicacion"),
    "fecha_adjudicacion": as_date("fecha_adjudicacion"),
    "valor_total_adjudicacion": as_amount("valor_total_adjudicacion"),
    "nombre_del_proveedor": cleaned("nombre_del_proveedor"),
    "documento_proveedor_adjudicado": _normalize_untyped_document(
        "nit_del_proveedor_adjudicado"
    ),
}

TENDER_CLEANING = CleaningSpec(
    datasets.TENDERS, columns=_COLUMNS, rules=_NOTICE_RULES | _AWARD_RULES
)
