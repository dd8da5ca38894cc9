-- The flags that differ between the two latest thresholds versions.
WITH latest AS (
    SELECT *, dense_rank() OVER (ORDER BY version_id DESC) AS age FROM threshold_lookup
), files AS (
    SELECT age, map(array_agg(umbral || '/' || grupo), array_agg(valor)) AS entry
    FROM latest WHERE age <= 2 GROUP BY age
), judged AS (
    SELECT nit_entidad, anio, age,
        CASE WHEN rf01_n_competitivos >= entry['rf01_min_procesos/']
            THEN rf01_share > entry['rf01_share_outlier/' || orden] END AS rf01_flag,
        rf02_pct_directa_valor > entry['rf02_pct_directa_valor_outlier/' || orden] AS rf02_flag,
        CASE WHEN n_contratos >= entry['rf06_min_contratos/']
            AND rf06_n_contratistas >= entry['rf06_min_contratistas/']
            THEN rf06_hhi > entry['rf06_hhi_alto/'] END AS rf06_flag,
        rf08_pct_diciembre > entry['rf08_pct_diciembre_p90/' || orden] AS rf08_flag,
        rf08_ratio_preelectoral > entry['rf08_preelectoral_p90/' || orden]
            AS rf08_flag_preelectoral,
        (rf19_score > entry['rf19_no_evaluable/']) IS TRUE AS rf19_no_evaluable
    FROM buyer_year_metrics, files
)
SELECT nit_entidad, anio, bandera, first(fired ORDER BY age DESC) AS antes,
    first(fired ORDER BY age) AS despues
FROM judged UNPIVOT INCLUDE NULLS (fired FOR bandera IN (COLUMNS('^rf')))
GROUP BY ALL HAVING antes IS DISTINCT FROM despues
