-- The buyer-year table with both platforms' contracts in place of the current one's.
-- replace: contract_rows with platform_contracts
-- replace: buyers with buyers
SELECT m.*, (
    SELECT count(*) FROM contract_rows c
    WHERE fuente = 'I' AND c.nit_entidad = m.nit_entidad AND c.anio IS NOT DISTINCT FROM m.anio
) AS n_legado
FROM buyer_year_metrics m
