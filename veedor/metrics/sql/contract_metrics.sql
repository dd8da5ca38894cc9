-- The per-contract flag.
SELECT c.*,
    CASE WHEN usual.cutoff IS NOT NULL
        THEN rf11_pct_prorroga > usual.cutoff AND rf11_pct_prorroga > lowest.cutoff
    END AS rf11_flag
FROM contract_measures c
JOIN cutoffs lowest ON lowest.umbral = 'rf11_min_pct'
LEFT JOIN cutoffs usual ON usual.umbral = 'rf11_pct_prorroga_p90' AND usual.grupo = tipo_de_contrato
