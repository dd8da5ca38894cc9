-- Trailing twelve-month shares, by joining each month to the contracts of its period.
WITH counted AS (
    SELECT nit_entidad, contratista_key, date_trunc('month', fecha_de_firma)::DATE AS signed, sano
    FROM contract_rows WHERE sano IS NOT NULL
), of_pair AS (
    SELECT nit_entidad, contratista_key, mes, sum(sano) AS valor_12m
    FROM (SELECT DISTINCT nit_entidad, contratista_key, signed AS mes FROM counted)
    JOIN counted USING (nit_entidad, contratista_key)
    WHERE date_diff('month', signed, mes) BETWEEN 0 AND 11
    GROUP BY ALL
), of_buyer AS (
    SELECT nit_entidad, mes, sum(sano) AS valor_entidad_12m, count(*) AS n_contratos_entidad_12m
    FROM (SELECT DISTINCT nit_entidad, signed AS mes FROM counted) JOIN counted USING (nit_entidad)
    WHERE date_diff('month', signed, mes) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT of_pair.*, valor_entidad_12m, n_contratos_entidad_12m,
    valor_12m / nullif(valor_entidad_12m, 0) AS rf05_share,
    CASE WHEN n_contratos_entidad_12m >= fewest.cutoff THEN rf05_share > most.cutoff END
        AS rf05_flag
FROM of_pair JOIN of_buyer USING (nit_entidad, mes)
JOIN cutoffs fewest ON fewest.umbral = 'rf05_min_contratos_12m'
JOIN cutoffs most ON most.umbral = 'rf05_share_outlier'
