-- The first contracts of each year.
SELECT socrata_id, id_contrato, year(@as_date(fecha_de_firma)) AS anio,
    row_number() OVER (PARTITION BY anio ORDER BY id_contrato NULLS LAST, socrata_id) AS posicion
FROM raw_contratos WHERE anio BETWEEN 2015 AND 2026 QUALIFY posicion <= 10000
