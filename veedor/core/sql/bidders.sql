-- One row per tender and bidder.
SELECT id_procedimiento, codigo_proveedor, coalesce(registered, offered) AS nit,
    CASE WHEN registered IS NOT NULL THEN 'registro' WHEN offered IS NOT NULL THEN 'oferta' END
        AS nit_origen,
    EXISTS (FROM raw_grupos WHERE codigo_grupo = codigo_proveedor) AS es_grupo,
    EXISTS (FROM raw_procesos WHERE id_del_proceso = id_procedimiento) AS en_procesos
FROM (
    SELECT id_procedimiento, codigo_proveedor, min(@canonical_nit(nit)) AS registered,
        min(@canonical_nit(nit_proveedor)) AS offered
    FROM raw_proponentes LEFT JOIN raw_proveedores ON codigo = codigo_proveedor
    GROUP BY ALL
)
