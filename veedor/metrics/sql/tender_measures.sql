-- What is measured per tender, before any threshold applies.
SELECT id_del_proceso, notice_uid, nit_entidad, departamento_entidad,
    year(fecha_de_publicacion)::INTEGER AS anio, modalidad_de_contratacion, adjudicado,
    proveedores_unicos_con, respuestas_al_procedimiento,
    @competitive(modalidad_de_contratacion) AS es_competitivo,
    CASE WHEN es_competitivo AND adjudicado
        THEN (1 IN (proveedores_unicos_con, respuestas_al_procedimiento)) IS TRUE
    END AS rf01_single_bid,
    fecha_adjudicacion - fecha_de_publicacion AS rf07_dias
FROM tender_rows
