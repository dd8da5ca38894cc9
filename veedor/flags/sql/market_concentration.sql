-- Supplier concentration per market.
SELECT categoria, departamento, sum(signed)::BIGINT AS n_contratos, count(*) AS n_contratistas,
    sum(spend) AS valor, sum(portion * portion) AS hhi,
    first(contratista_key ORDER BY spend DESC, contratista_key) AS lider,
    CASE WHEN n_contratos >= 10 AND n_contratistas >= 3 THEN hhi > 0.25 END AS rf06_flag
FROM (
    SELECT codigo_de_categoria_principal AS categoria, departamento, contratista_key,
        count(*) AS signed, sum(sano) AS spend,
        spend / sum(spend) OVER (PARTITION BY categoria, departamento) AS portion
    FROM contract_rows
    WHERE contratista_resuelto AND sano > 0
        AND @cleaned(categoria) IS NOT NULL AND @cleaned(departamento) IS NOT NULL
    GROUP BY categoria, departamento, contratista_key
)
GROUP BY categoria, departamento
