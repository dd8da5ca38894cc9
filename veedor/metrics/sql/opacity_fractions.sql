-- The opacity fractions and their mean, per buyer and year.
WITH defects AS (
    SELECT nit_entidad, anio, NOT contratista_resuelto AS nameless,
        ifnull(valor_del_contrato, 0) = 0 AS unpriced, valor_atipico AS giant
    FROM contract_rows
    UNION ALL BY NAME
    SELECT nit_entidad, year(fecha_de_publicacion)::INTEGER AS anio,
        CASE WHEN adjudicado THEN documento_proveedor_adjudicado IS NULL END AS no_winner
    FROM tender_rows
)
SELECT nit_entidad, anio, avg(nameless::INTEGER) AS rf19_pct_contratistas_no_resueltos,
    avg(unpriced::INTEGER) AS rf19_pct_valor_cero, avg(giant::INTEGER) AS rf19_pct_valor_atipico,
    avg(no_winner::INTEGER) AS rf19_pct_procesos_sin_proveedor,
    list_avg([rf19_pct_contratistas_no_resueltos, rf19_pct_valor_cero, rf19_pct_valor_atipico,
        rf19_pct_procesos_sin_proveedor]) AS rf19_score
FROM defects WHERE nit_entidad IS NOT NULL GROUP BY nit_entidad, anio
