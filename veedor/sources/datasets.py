"""The published datasets and their pinned schemas.

Raw tables store every column as a string. Pinning the column names makes a job fail when the
portal drops or renames a column, instead of silently computing on nulls.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Metadata columns that the portal adds to the buyer's data: row id and last-modified timestamp.
PORTAL_COLUMNS = ("socrata_id", "socrata_updated_at")

# Longer names that the portal also uses for two pinned columns.
COLUMN_ALIASES = {
    "tipo_de_identificaci_n_representante_legal": "tipo_de_identificaci_n_representante",
    "recursos_propios_alcald_as_gobernaciones_y_resguardos_ind_genas_": (
        "recursos_propios_alcald_as"
    ),
}


def build_string_schema(column_names: tuple[str, ...] | list[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


@dataclass(frozen=True)
class Dataset:
    """A published dataset. Its natural key identifies a row's entity and may have duplicates."""

    name: str
    natural_key: str
    published: tuple[str, ...]
    portal_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.portal_columns + self.published

    @property
    def row_id(self) -> str:
        """The column that best identifies a single row."""
        return self.portal_columns[0] if self.portal_columns else self.natural_key

    @property
    def schema(self) -> StructType:
        return build_string_schema(self.columns)

    @property
    def table(self) -> str:
        """The name of the dataset's raw table in a store."""
        return f"raw/{self.name}"

    @property
    def pulls_table(self) -> str:
        """The name of the table that stores the dataset's daily pulls as delivered."""
        return f"pulls/{self.name}"

    def pinned(self, df: DataFrame) -> DataFrame:
        """Select the pinned columns from ``df`` by name, raising if any are missing."""
        if tuple(df.columns) == self.columns:
            return df
        df = df.withColumnsRenamed(COLUMN_ALIASES)
        missing_columns = sorted(set(self.columns) - set(df.columns))
        if missing_columns:
            raise ValueError(
                f"dataset {self.name} lacks pinned columns: {', '.join(missing_columns)}"
            )
        return df.select(*self.columns)


def _split_column_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Column names of each dataset, in the order the portal publishes them.
CONTRACTS = Dataset(
    name="contratos",
    natural_key="id_contrato",
    portal_columns=PORTAL_COLUMNS,
    published=_split_column_names("""
        nombre_entidad nit_entidad departamento ciudad localizaci_n orden sector rama
        entidad_centralizada proceso_de_compra id_contrato referencia_del_contrato estado_contrato
        codigo_de_categoria_principal descripcion_del_proceso tipo_de_contrato
        modalidad_de_contratacion justificacion_modalidad_de fecha_de_firma
        fecha_de_inicio_del_contrato fecha_de_fin_del_contrato condiciones_de_entrega
        tipodocproveedor documento_proveedor proveedor_adjudicado es_grupo es_pyme
        habilita_pago_adelantado liquidaci_n obligaci_n_ambiental obligaciones_postconsumo
        reversion origen_de_los_recursos destino_gasto valor_del_contrato valor_de_pago_adelantado
        valor_facturado valor_pendiente_de_pago valor_pagado valor_amortizado valor_pendiente_de
        valor_pendiente_de_ejecucion saldo_cdp saldo_vigencia espostconflicto dias_adicionados
        puntos_del_acuerdo pilares_del_acuerdo urlproceso nombre_representante_legal
        nacionalidad_representante_legal domicilio_representante_legal
        tipo_de_identificaci_n_representante identificaci_n_representante_legal
        g_nero_representante_legal presupuesto_general_de_la_nacion_pgn
        sistema_general_de_participaciones sistema_general_de_regal_as recursos_propios_alcald_as
        recursos_de_credito recursos_propios ultima_actualizacion codigo_entidad codigo_proveedor
        fecha_inicio_liquidacion fecha_fin_liquidacion objeto_del_contrato duraci_n_del_contrato
        nombre_del_banco tipo_de_cuenta n_mero_de_cuenta el_contrato_puede_ser_prorrogado
        fecha_de_notificaci_n_de_prorrogaci_n nombre_ordenador_del_gasto
        tipo_de_documento_ordenador_del_gasto n_mero_de_documento_ordenador_del_gasto
        nombre_supervisor tipo_de_documento_supervisor n_mero_de_documento_supervisor
        nombre_ordenador_de_pago tipo_de_documento_ordenador_de_pago
        n_mero_de_documento_ordenador_de_pago documentos_tipo descripcion_documentos_tipo
    """),
)

TENDERS = Dataset(
    name="procesos",
    natural_key="id_del_proceso",
    portal_columns=PORTAL_COLUMNS,
    published=_split_column_names("""
        entidad nit_entidad departamento_entidad ciudad_entidad ordenentidad codigo_pci
        id_del_proceso referencia_del_proceso ppi id_del_portafolio nombre_del_procedimiento
        descripci_n_del_procedimiento fase fecha_de_publicacion_del fecha_de_ultima_publicaci
        fecha_de_publicacion_fase fecha_de_publicacion_fase_1 fecha_de_publicacion
        fecha_de_publicacion_fase_2 fecha_de_publicacion_fase_3 precio_base
        modalidad_de_contratacion justificaci_n_modalidad_de duracion unidad_de_duracion
        fecha_de_recepcion_de fecha_de_apertura_de_respuesta fecha_de_apertura_efectiva
        ciudad_de_la_unidad_de nombre_de_la_unidad_de proveedores_invitados
        proveedores_con_invitacion visualizaciones_del proveedores_que_manifestaron
        respuestas_al_procedimiento respuestas_externas conteo_de_respuestas_a_ofertas
        proveedores_unicos_con numero_de_lotes estado_del_procedimiento
        id_estado_del_procedimiento adjudicado id_adjudicacion codigoproveedor
        departamento_proveedor ciudad_proveedor fecha_adjudicacion valor_total_adjudicacion
        nombre_del_adjudicador nombre_del_proveedor nit_del_proveedor_adjudicado
        codigo_principal_de_categoria estado_de_apertura_del_proceso tipo_de_contrato
        subtipo_de_contrato categorias_adicionales urlproceso codigo_entidad estado_resumen
    """),
)

BIDS = Dataset(
    name="proponentes",
    natural_key="id_procedimiento",
    published=_split_column_names("""
        id_procedimiento fecha_publicaci_n nombre_procedimiento nit_entidad codigo_entidad
        entidad_compradora proveedor nit_proveedor codigo_proveedor
    """),
)

CONSORTIA = Dataset(
    name="grupos",
    natural_key="codigo_grupo",
    published=_split_column_names("""
        codigo_grupo nombre_grupo nit_grupo tipo_empresa_grupo fecha_creaci_n_grupo esta_activo
        nombre_representante_legal_grupo numero_doc_representante_legal_grupo codigo_participante
        nombre_participante nit_participante tipo_empresa_participante fecha_creaci_n_participante
        participacion es_lider_del_grupo
    """),
)

SUPPLIER_REGISTER = Dataset(
    name="proveedores",
    natural_key="codigo",
    published=_split_column_names("""
        codigo nombre nit es_entidad es_grupo esta_activa espyme fecha_creacion tipo_empresa pais
        departamento municipio telefono correo nombre_representante_legal
        tipo_doc_representante_legal numero_doc_representante_legal
    """),
)

BUSINESS_REGISTER = Dataset(
    name="matriculas",
    natural_key="matricula",
    published=_split_column_names("""
        matricula codigo_camara camara_comercio razon_social clase_identificacion
        numero_identificacion nit digito_verificacion fecha_matricula fecha_cancelacion
        ultimo_ano_renovado estado_matricula organizacion_juridica cod_ciiu_act_econ_pri
        representante_legal num_identificacion_representante_legal
    """),
)

SANCTIONS = Dataset(
    name="sanciones",
    natural_key="numero_siri",
    published=_split_column_names("""
        numero_siri tipo_inhabilidad calidad_persona nombre_tipo_identificacion
        numero_identificacion primer_nombre primer_apellido segundo_apellido cargo sanciones
        duracion_anos duracion_mes duracion_dias autoridad fecha_efectos_juridicos
        entidad_sancionado
    """),
)

LEGACY = Dataset(
    name="legado",
    natural_key="uid",
    published=_split_column_names("""
        uid numero_de_constancia nombre_entidad nit_de_la_entidad orden_entidad
        departamento_entidad municipio_entidad modalidad_de_contratacion estado_del_proceso
        tipo_de_contrato detalle_del_objeto_a_contratar tipo_identifi_del_contratista
        identificacion_del_contratista nom_razon_social_contratista identific_representante_legal
        cuantia_proceso cuantia_contrato valor_total_de_adiciones valor_contrato_con_adiciones
        tiempo_adiciones_en_dias tiempo_adiciones_en_meses fecha_de_cargue
        fecha_de_firma_del_contrato fecha_ini_ejec_contrato fecha_fin_ejec_contrato
    """),
)

BRIDGE = Dataset(
    name="integrado",
    natural_key="numero_del_contrato",
    published=_split_column_names("""
        numero_del_contrato origen nombre_de_la_entidad nit_de_la_entidad departamento_entidad
        modalidad_de_contrataci_n tipo_de_contrato fecha_de_firma_del_contrato
        fecha_inicio_ejecuci_n fecha_fin_ejecuci_n valor_contrato nom_raz_social_contratista
        tipo_documento_proveedor documento_proveedor
    """),
)

PURCHASE_PLANS = Dataset(
    name="plan",
    natural_key="id_linea",
    published=_split_column_names("""
        id_linea id_paa_encabezado nit_entidad codigo_entidad nombre_entidad annio version_del_paa
        descripcion modalidad categorias_unspsc valor_total_esperado procesos_relacionados
    """),
)

# These three come from other publishers with varying schemas; only required columns are listed.
STORE_ORDERS = Dataset(
    "ordenes", "id_orden", _split_column_names("id_orden entidad proveedor")
)
FINES = Dataset(
    "multas",
    "id_contrato",
    _split_column_names("id_contrato tipo_documento documento fecha valor"),
)
BULLETINS = Dataset(
    "boletines",
    "documento",
    _split_column_names("tipo_documento documento fecha_corte"),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        CONTRACTS,
        TENDERS,
        BIDS,
        CONSORTIA,
        SUPPLIER_REGISTER,
        BUSINESS_REGISTER,
        SANCTIONS,
        LEGACY,
        BRIDGE,
        PURCHASE_PLANS,
        STORE_ORDERS,
        FINES,
        BULLETINS,
    )
}
