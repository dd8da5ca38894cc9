-- How often each flag fires under freshly calibrated thresholds.
-- replace: cutoffs with tolerant_cutoffs
SELECT bandera, count(*) FILTER (fired) AS n_true, count(*) FILTER (NOT fired) AS n_false,
    count(*) FILTER (fired IS NULL) AS n_null
FROM (
    SELECT bandera, fired FROM buyer_year_metrics
    UNPIVOT INCLUDE NULLS (fired FOR bandera IN (COLUMNS('_flag|_no_evaluable')))
    UNION ALL SELECT 'rf05_flag', rf05_flag FROM supplier_shares
    UNION ALL SELECT 'rf11_flag', rf11_flag FROM contract_metrics
    UNION ALL SELECT 'rf07_ventana', rf07_ventana <> '' FROM tender_metrics
)
GROUP BY ALL
