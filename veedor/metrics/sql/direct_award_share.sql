-- The direct-award shares with their flag.
SELECT y.* EXCLUDE (rf08_pct_diciembre), rf02_pct_directa_valor > cutoff AS rf02_flag
FROM yearly_contracts y
LEFT JOIN peer_cutoffs ON buyer = nit_entidad AND umbral = 'rf02_pct_directa_valor_outlier'
