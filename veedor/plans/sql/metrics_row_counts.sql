-- Rows of each table of the metrics layer, beside those of the clean layer.
SELECT *, (SELECT count(*) FROM contract_rows) AS n_contratos,
    (SELECT count(*) FROM tender_rows) AS n_procesos
FROM (
    SELECT 'procesos' AS tabla, count(*) AS n_filas FROM tender_metrics
    UNION ALL SELECT 'contratos', count(*) FROM contract_metrics
    UNION ALL SELECT 'entidad_anio', count(*) FROM buyer_year_metrics
    UNION ALL SELECT 'entidad_contratista_12m', count(*) FROM supplier_shares
)
