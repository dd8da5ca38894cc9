-- The calibrated thresholds, with each cutoff moved outwards by the allowed noise.
SELECT umbral, grupo, valor + CASE
    WHEN umbral SIMILAR TO '.*_min_(procesos|contrat).*' THEN 0
    WHEN umbral = 'rf07_ventana.p05' THEN -1e-9
    ELSE 1e-9
END AS cutoff
FROM calibrated_thresholds
