-- Keys that find their counterpart, per link.
WITH sought(enlace, llave, found) AS (
    SELECT 'contrato_proceso', notice_uid, notice_uid IN (SELECT notice_uid FROM tender_rows)
    FROM contract_rows
    UNION SELECT 'proponente_proceso', id_procedimiento,
        id_procedimiento IN (SELECT id_del_proceso FROM raw_procesos)
    FROM raw_proponentes
    UNION SELECT 'proponente_registro', codigo_proveedor,
        codigo_proveedor IN (SELECT codigo FROM raw_proveedores)
    FROM raw_proponentes
    UNION SELECT 'contrato_grupo', if(es_grupo, codigo_proveedor, NULL),
        codigo_proveedor IN (SELECT codigo_grupo FROM raw_grupos)
    FROM contract_rows
    UNION SELECT 'miembro_contratista', nit,
        nit IN (SELECT documento_contratista FROM contract_rows)
    FROM (SELECT @canonical_nit(nit_participante) AS nit FROM raw_grupos)
    UNION SELECT 'contratista_matricula',
        if(tipo_documento_contratista ILIKE '%nit%', documento_contratista, NULL),
        documento_contratista IN (SELECT nit FROM raw_matriculas WHERE clase_identificacion = 'NIT')
    FROM contract_rows
)
SELECT enlace, count(llave) AS n_llaves, count(llave) FILTER (found) AS n_halladas,
    n_halladas / nullif(n_llaves, 0) AS cobertura
FROM sought GROUP BY enlace
