-- Tenders with several bidders of one cluster.
WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY id_procedimiento) AS n_proponentes, EXISTS (
        FROM tender_rows WHERE adjudicado
            AND id_del_proceso = id_procedimiento AND codigoproveedor = codigo_proveedor
    ) AS won
    FROM distinct_bids
)
SELECT id_procedimiento, cluster_id, count(*) AS n_del_cluster, n_proponentes,
    n_del_cluster = n_proponentes AS sin_rivales, bool_or(won) AS gano
FROM marked JOIN supplier_clusters ON codigo = codigo_proveedor
GROUP BY id_procedimiento, cluster_id, n_proponentes HAVING n_del_cluster > 1
