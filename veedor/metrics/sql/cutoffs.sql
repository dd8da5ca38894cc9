-- The current thresholds.
SELECT umbral, grupo, valor AS cutoff FROM threshold_lookup WHERE vigente
