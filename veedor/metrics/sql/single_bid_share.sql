-- The single-bid share with its flag.
SELECT y.*,
    CASE WHEN rf01_n_competitivos >= fewest.cutoff THEN rf01_share > peers.cutoff END AS rf01_flag
FROM yearly_tenders y
JOIN cutoffs fewest ON fewest.umbral = 'rf01_min_procesos'
LEFT JOIN peer_cutoffs peers ON buyer = nit_entidad AND peers.umbral = 'rf01_share_outlier'
