-- The newest row of each contract, and of each row id without a contract id, after all pulls.
SELECT DISTINCT ON (id_contrato, if(id_contrato IS NULL, socrata_id, NULL)) * EXCLUDE (recibido_en)
FROM (FROM raw_contratos UNION ALL BY NAME FROM delta_contratos)
ORDER BY socrata_updated_at DESC, socrata_id DESC, recibido_en DESC NULLS LAST
