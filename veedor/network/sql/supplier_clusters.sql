-- Clusters, from the transitive closure of the links.
WITH RECURSIVE reach(codigo, reached) AS (
    SELECT codigo, codigo FROM raw_proveedores
    UNION
    SELECT codigo, b FROM reach JOIN contact_links ON a = reached
)
SELECT codigo, min(reached) AS cluster_id, count(DISTINCT reached) AS n_proveedores
FROM reach GROUP BY codigo
