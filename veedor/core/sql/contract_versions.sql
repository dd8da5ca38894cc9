-- One row per contract and time of change, from the snapshot and the pulls.
SELECT DISTINCT ON (id_contrato, socrata_updated_at) * EXCLUDE (recibido_en)
FROM (FROM raw_contratos UNION ALL BY NAME FROM delta_contratos)
WHERE id_contrato IS NOT NULL
ORDER BY socrata_id DESC, recibido_en DESC NULLS LAST
