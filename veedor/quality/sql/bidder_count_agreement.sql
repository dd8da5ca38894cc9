-- Declared against listed bidder counts.
SELECT modalidad_de_contratacion, count(*) AS n_procesos, count(listed) AS n_cubiertos,
    count(*) FILTER (listed = proveedores_unicos_con) AS n_iguales,
    count(*) FILTER (listed > proveedores_unicos_con) AS n_mayores,
    nullif(corr(listed, proveedores_unicos_con), 'NaN') AS correlacion
FROM tender_rows LEFT JOIN (
    SELECT id_procedimiento, count(DISTINCT codigo_proveedor) AS listed
    FROM raw_proponentes GROUP BY ALL
) ON id_procedimiento = id_del_proceso
WHERE adjudicado AND proveedores_unicos_con IS NOT NULL
GROUP BY ALL
