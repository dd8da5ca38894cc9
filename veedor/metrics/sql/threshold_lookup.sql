-- Every number of every thresholds version.
WITH top AS (
    SELECT version_id, entry.key AS umbral, entry.value FROM umbrales, json_each(contenido) entry
), grouped AS (
    SELECT version_id, umbral, entry.key AS grupo, entry.value
    FROM top, json_each(top.value) entry WHERE json_type(top.value) = 'OBJECT'
), leaves AS (
    SELECT version_id, umbral, '' AS grupo, value FROM top
    UNION ALL FROM grouped
    UNION ALL
    SELECT version_id, umbral || '.' || entry.key, grupo, entry.value
    FROM grouped, json_each(grouped.value) entry WHERE json_type(grouped.value) = 'OBJECT'
)
SELECT version_id, umbral, grupo, value::DOUBLE AS valor,
    version_id = max(version_id) OVER () AS vigente
FROM leaves WHERE json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
