-- The clean contracts table.
SELECT 'II' AS fuente, id_contrato, proceso_de_compra, notice_uid, referencia_del_contrato,
    estado_contrato, nit_entidad, codigo_entidad, c.departamento, ciudad, c.orden, c.sector, rama,
    entidad_centralizada, tipo_documento_contratista, documento_contratista, contratista_resuelto,
    contratista_key, codigo_proveedor, es_grupo, es_pyme, tipo_de_contrato,
    modalidad_de_contratacion, justificacion_modalidad_de AS justificacion_modalidad,
    codigo_de_categoria_principal, descripcion_del_proceso, objeto_del_contrato, fecha_de_firma,
    fecha_de_inicio, fecha_de_fin, ultima_actualizacion, valor_del_contrato, valor_pagado,
    valor_facturado, valor_pendiente_de_ejecucion, valor_atipico, dias_adicionados,
    nombre_representante_legal,
    @cleaned(tipo_de_identificaci_n_representante) AS tipo_identificacion_representante_legal,
    @cleaned(identificaci_n_representante_legal) AS identificacion_representante_legal,
    nombre_supervisor, @cleaned(tipo_de_documento_supervisor) AS tipo_documento_supervisor,
    @cleaned(n_mero_de_documento_supervisor) AS documento_supervisor, origen_de_los_recursos,
    destino_gasto, urlproceso, NULL::VARCHAR AS duplicado_de,
    nombre_entidad, buyer.nombre_canonico AS nombre_entidad_canonico,
    nombre_contratista, seller.nombre_canonico AS nombre_contratista_canonico
FROM contract_rows c
LEFT JOIN buyers buyer USING (nit_entidad)
LEFT JOIN suppliers seller USING (contratista_key)
