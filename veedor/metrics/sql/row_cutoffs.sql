-- Cutoffs over all tenders and contracts.
WITH waits AS (
    SELECT modalidad_de_contratacion || '|' || anio AS grupo, rf07_dias AS x FROM tender_measures
), measured(umbral, grupo, n, valor) AS (
    SELECT 'rf07_ventana.p05', grupo, count(x), quantile_cont(x, 0.05) FROM waits GROUP BY grupo
    UNION ALL
    SELECT 'rf07_ventana.p95', grupo, count(x), quantile_cont(x, 0.95) FROM waits GROUP BY grupo
    UNION ALL
    SELECT 'rf11_pct_prorroga_p90', tipo_de_contrato, count(rf11_pct_prorroga),
        quantile_cont(rf11_pct_prorroga, 0.9)
    FROM contract_measures GROUP BY tipo_de_contrato
)
SELECT *, n >= 200 AS publicado FROM measured WHERE n > 0 AND grupo IS NOT NULL
