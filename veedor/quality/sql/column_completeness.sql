-- Nulls and placeholders per published column.
SELECT tabla, columna, count(*) AS n_filas, count(cell) AS n_no_nulos,
    count(*) FILTER (cell = 'No Definido') AS n_no_definido,
    count(cell) - count(@cleaned(cell)) AS n_placeholder
FROM (
    SELECT 'raw_contratos' AS tabla, *
    FROM raw_contratos UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_procesos', *
    FROM raw_procesos UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(*)))
)
WHERE columna NOT IN ('socrata_id', 'socrata_updated_at')
GROUP BY ALL
