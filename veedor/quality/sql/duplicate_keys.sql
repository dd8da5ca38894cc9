-- Natural keys with several rows.
SELECT tabla, llave, count(*) AS n_filas, count(DISTINCT content) AS n_versiones,
    n_versiones = 1 AS solo_repetidas
FROM (
    SELECT 'raw_contratos' AS tabla, id_contrato AS llave,
        [*COLUMNS(* EXCLUDE (socrata_id, socrata_updated_at))] AS content
    FROM raw_contratos
    UNION ALL
    SELECT 'raw_procesos', id_del_proceso, [*COLUMNS(* EXCLUDE (socrata_id, socrata_updated_at))]
    FROM raw_procesos
)
WHERE llave IS NOT NULL GROUP BY tabla, llave HAVING n_filas > 1
