-- Every number of a freshly calibrated thresholds file.
SELECT umbral, grupo, valor FROM buyer_cutoffs WHERE publicado
UNION ALL SELECT umbral, grupo, valor FROM row_cutoffs WHERE publicado
UNION ALL SELECT 'rf19_no_evaluable', '', ifnull(quantile_cont(rf19_score, 0.9), 1)
FROM opacity_fractions
UNION ALL VALUES ('rf01_min_procesos', '', 20), ('rf05_min_contratos_12m', '', 20),
    ('rf05_share_outlier', '', 0.4), ('rf06_hhi_alto', '', 0.25), ('rf06_min_contratos', '', 10),
    ('rf06_min_contratistas', '', 3), ('rf11_min_pct', '', 0.5)
