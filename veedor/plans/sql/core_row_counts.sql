-- Rows of each table of the clean layer.
SELECT unnest(['contratos', 'contratos_unicos']) AS tabla, count(*) AS n_filas FROM contract_rows
UNION ALL SELECT 'procesos', count(*) FROM tender_rows
UNION ALL SELECT 'entidades', count(*) FROM buyers
UNION ALL SELECT 'contratistas', count(*) FROM suppliers
