-- The concentration index with its flag.
WITH portions AS (
    SELECT nit_entidad, anio, count(*) AS signed,
        sum(sano) FILTER (sano > 0 AND contratista_resuelto) AS spend,
        spend / sum(spend) OVER (PARTITION BY nit_entidad, anio) AS portion
    FROM contract_rows WHERE nit_entidad IS NOT NULL GROUP BY nit_entidad, anio, contratista_key
)
SELECT nit_entidad, anio, sum(portion * portion) AS rf06_hhi, count(spend) AS rf06_n_contratistas,
    CASE WHEN sum(signed) >= (SELECT cutoff FROM cutoffs WHERE umbral = 'rf06_min_contratos')
        AND count(spend) >= (SELECT cutoff FROM cutoffs WHERE umbral = 'rf06_min_contratistas')
        THEN rf06_hhi > (SELECT cutoff FROM cutoffs WHERE umbral = 'rf06_hhi_alto')
    END AS rf06_flag
FROM portions GROUP BY nit_entidad, anio HAVING count(spend) > 0
