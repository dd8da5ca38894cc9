-- Distinct tenders with typed values and an identified buyer.
SELECT id_del_proceso, referencia_del_proceso, @notice_uid(urlproceso) AS notice_uid,
    nit AS nit_entidad, codigo_entidad, codigo_pci, departamento_entidad, ciudad_entidad,
    ordenentidad, fase, estado_del_procedimiento, estado_de_apertura_del_proceso, estado_resumen,
    nombre_del_procedimiento, descripci_n_del_procedimiento AS descripcion_del_procedimiento,
    modalidad_de_contratacion, justificaci_n_modalidad_de AS justificacion_modalidad,
    tipo_de_contrato, subtipo_de_contrato, codigo_principal_de_categoria,
    @as_amount(precio_base) AS precio_base, @as_integer(duracion) AS duracion, unidad_de_duracion,
    @as_date(fecha_de_publicacion_del) AS fecha_de_publicacion,
    @as_date(fecha_de_ultima_publicaci) AS fecha_de_ultima_publicacion,
    @as_date(fecha_de_recepcion_de) AS fecha_de_recepcion_de_respuestas,
    @as_date(fecha_adjudicacion) AS fecha_adjudicacion,
    @as_boolean(adjudicado) AS adjudicado, @cleaned(id_adjudicacion) AS id_adjudicacion,
    @as_amount(valor_total_adjudicacion) AS valor_total_adjudicacion,
    @as_integer(proveedores_invitados) AS proveedores_invitados,
    @as_integer(proveedores_con_invitacion) AS proveedores_con_invitacion,
    @as_integer(proveedores_que_manifestaron) AS proveedores_que_manifestaron,
    @as_integer(respuestas_al_procedimiento) AS respuestas_al_procedimiento,
    @as_integer(respuestas_externas) AS respuestas_externas,
    @as_integer(conteo_de_respuestas_a_ofertas) AS conteo_de_respuestas_a_ofertas,
    @as_integer(proveedores_unicos_con) AS proveedores_unicos_con,
    @as_integer(numero_de_lotes) AS numero_de_lotes,
    @as_integer(visualizaciones_del) AS visualizaciones,
    @cleaned(nombre_del_proveedor) AS nombre_del_proveedor,
    coalesce(nullif(@digits(winner), ''), winner) AS documento_proveedor_adjudicado,
    codigoproveedor, departamento_proveedor, ciudad_proveedor, urlproceso,
    trim(entidad, ' ') AS entidad
FROM (
    SELECT DISTINCT * EXCLUDE (socrata_id, socrata_updated_at),
        @cleaned(nit_del_proveedor_adjudicado) AS winner
    FROM raw_procesos
) published
LEFT JOIN buyer_nits ON raw_nit = published.nit_entidad
