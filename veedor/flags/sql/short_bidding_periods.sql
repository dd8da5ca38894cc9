-- Days for bidding against those of the same procedure type and year.
WITH periods AS (
    SELECT id_del_proceso, buyer AS nit_entidad, modalidad_de_contratacion, year(published) AS anio,
        @as_date(fecha_de_recepcion_de) - published AS dias
    FROM newest_tenders WHERE @competitive(modalidad_de_contratacion)
), peers AS (
    SELECT modalidad_de_contratacion, anio, count(*) AS n_pares,
        round(quantile_cont(dias, 0.05), 6) AS p05_dias
    FROM periods WHERE dias >= 0 GROUP BY ALL
)
SELECT *, CASE WHEN dias >= 0 AND n_pares >= 40 THEN dias < p05_dias END AS plazo_corto
FROM periods LEFT JOIN peers USING (modalidad_de_contratacion, anio)
