-- December's share with its flag.
SELECT nit_entidad, anio, rf08_pct_diciembre, rf08_pct_diciembre > cutoff AS rf08_flag
FROM yearly_contracts
LEFT JOIN peer_cutoffs ON buyer = nit_entidad AND umbral = 'rf08_pct_diciembre_p90'
