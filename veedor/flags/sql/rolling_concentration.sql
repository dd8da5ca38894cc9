-- Supplier concentration over three rolling years.
WITH counted AS (
    SELECT nit_entidad, contratista_key, anio AS signed, sano
    FROM contract_rows WHERE contratista_resuelto AND sano > 0
)
SELECT nit_entidad, anio, sum(spend) AS valor_3a, count(*) AS n_contratistas_3a,
    sum(portion * portion) AS hhi_3a
FROM (
    SELECT nit_entidad, anio, sum(sano) AS spend,
        spend / sum(spend) OVER (PARTITION BY nit_entidad, anio) AS portion
    FROM (SELECT DISTINCT nit_entidad, signed AS anio FROM counted) JOIN counted USING (nit_entidad)
    WHERE signed BETWEEN anio - 2 AND anio
    GROUP BY nit_entidad, anio, contratista_key
)
GROUP BY ALL
