-- Cutoffs of the buyer-year indicators per administrative level.
WITH eligible(nit_entidad, umbral, x) AS (
    SELECT nit_entidad, 'rf01_share_outlier', rf01_share
    FROM yearly_tenders WHERE rf01_n_competitivos >= 20
    UNION ALL SELECT nit_entidad, 'rf02_pct_directa_valor_outlier', rf02_pct_directa_valor
    FROM yearly_contracts WHERE n_contratos >= 20
    UNION ALL SELECT nit_entidad, 'rf08_pct_diciembre_p90', rf08_pct_diciembre
    FROM yearly_contracts WHERE n_contratos >= 20
    UNION ALL SELECT nit_entidad, 'rf08_preelectoral_p90', rf08_ratio_preelectoral
    FROM pre_election_ratios
)
SELECT umbral, grupo, n,
    if(umbral LIKE '%outlier', least(q[4], q[2] + 1.5 * (q[2] - q[1])), q[3]) AS valor,
    n >= 200 AS publicado, valor >= if(umbral = 'rf08_preelectoral_p90', 6, 1) - 1e-9 AS en_techo
FROM (
    SELECT umbral, orden AS grupo, count(*) AS n, quantile_cont(x, [0.25, 0.75, 0.9, 0.95]) AS q
    FROM eligible JOIN buyers USING (nit_entidad)
    WHERE x IS NOT NULL AND orden IS NOT NULL GROUP BY ALL
)
