-- The saved versions and a new calibration, each number beside that of the version before.
WITH numbers AS (
    SELECT version_id, umbral, grupo, valor FROM threshold_lookup
    UNION ALL
    SELECT (SELECT ifnull(max(version_id), 0) + 1 FROM umbrales), * FROM calibrated_thresholds
), carried AS (
    SELECT (SELECT min(version_id) FROM numbers WHERE version_id > n.version_id) AS version_id,
        umbral, grupo, valor AS valor_anterior
    FROM numbers n
)
SELECT *,
    CASE WHEN valor_anterior IS NULL THEN 'nuevo' WHEN valor IS NULL THEN 'retirado'
        WHEN abs(valor - valor_anterior) <= 1e-9 THEN 'igual' ELSE 'cambiado' END AS cambio,
    version_id = max(version_id) OVER () AS vigente
FROM numbers FULL JOIN carried USING (version_id, umbral, grupo)
WHERE version_id IS NOT NULL
