-- The pre-election ratio with its flag.
SELECT y.*, rf08_ratio_preelectoral > cutoff AS rf08_flag_preelectoral
FROM pre_election_ratios y
LEFT JOIN peer_cutoffs ON buyer = nit_entidad AND umbral = 'rf08_preelectoral_p90'
