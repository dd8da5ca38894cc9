-- Contracts with consortia per buyer.
WITH recurring AS (
    SELECT DISTINCT ON (nit_entidad) nit_entidad, codigo_participante,
        count(DISTINCT codigo_grupo) AS seats
    FROM contract_rows JOIN consortium_members ON codigo_grupo = codigo_proveedor
    WHERE es_grupo GROUP BY nit_entidad, codigo_participante
    ORDER BY seats DESC, codigo_participante
)
SELECT nit_entidad, count(*) AS n_contratos, count(*) FILTER (es_grupo) AS n_a_grupos,
    n_a_grupos / n_contratos AS tasa_grupos,
    count(DISTINCT codigo_proveedor) FILTER (es_grupo) AS n_grupos,
    codigo_participante AS miembro_recurrente, ifnull(seats, 0) AS n_grupos_del_miembro
FROM contract_rows LEFT JOIN recurring USING (nit_entidad)
WHERE nit_entidad IS NOT NULL GROUP BY nit_entidad, codigo_participante, seats
