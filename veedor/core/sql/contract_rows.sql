-- Distinct contracts with typed values and identified parties, and three helper columns.
SELECT *, year(fecha_de_firma)::INTEGER AS anio, @direct(modalidad_de_contratacion) AS es_directa,
    CASE WHEN valor_del_contrato <= 500000000000 THEN valor_del_contrato END AS sano,
    (valor_del_contrato > 500000000000) IS TRUE AS valor_atipico
FROM (
    SELECT published.* REPLACE (
            tax.nit AS nit_entidad,
            trim(nombre_entidad, ' ') AS nombre_entidad,
            @as_boolean(es_grupo) AS es_grupo,
            @as_boolean(es_pyme) AS es_pyme,
            @as_date(fecha_de_firma) AS fecha_de_firma,
            @as_date(ultima_actualizacion) AS ultima_actualizacion,
            @as_amount(valor_del_contrato) AS valor_del_contrato,
            @as_amount(valor_pagado) AS valor_pagado,
            @as_amount(valor_facturado) AS valor_facturado,
            @as_amount(valor_pendiente_de_ejecucion) AS valor_pendiente_de_ejecucion,
            @as_integer(dias_adicionados) AS dias_adicionados,
            @cleaned(nombre_representante_legal) AS nombre_representante_legal,
            @cleaned(nombre_supervisor) AS nombre_supervisor
        ),
        party.* EXCLUDE (tipodocproveedor, documento_proveedor, n_rows),
        @notice_uid(urlproceso) AS notice_uid,
        @cleaned(proveedor_adjudicado) AS nombre_contratista,
        @as_date(fecha_de_inicio_del_contrato) AS fecha_de_inicio,
        @as_date(fecha_de_fin_del_contrato) AS fecha_de_fin
    FROM (SELECT DISTINCT * EXCLUDE (socrata_id, socrata_updated_at) FROM raw_contratos) published
    LEFT JOIN buyer_nits tax ON tax.raw_nit = published.nit_entidad
    JOIN supplier_identities party
        ON party.tipodocproveedor IS NOT DISTINCT FROM published.tipodocproveedor
        AND party.documento_proveedor IS NOT DISTINCT FROM published.documento_proveedor
)
