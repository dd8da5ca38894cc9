-- Changes of winner within a cluster, per buyer.
WITH wins AS (
    SELECT DISTINCT nit_entidad, cluster_id, fecha_de_firma, id_contrato, codigo
    FROM contract_rows JOIN supplier_clusters ON codigo = codigo_proveedor
    WHERE @competitive(modalidad_de_contratacion)
), ordered AS (
    SELECT *, lag(codigo) OVER (
        PARTITION BY nit_entidad, cluster_id ORDER BY fecha_de_firma, id_contrato, codigo
    ) AS earlier
    FROM wins WHERE COLUMNS(*) IS NOT NULL
)
SELECT nit_entidad, cluster_id, count(*) AS n_contratos, count(DISTINCT codigo) AS n_ganadores,
    count(*) FILTER (earlier <> codigo) AS n_cambios, n_cambios / (n_contratos - 1) AS tasa_rotacion
FROM ordered GROUP BY nit_entidad, cluster_id HAVING n_ganadores > 1
