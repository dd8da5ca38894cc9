-- Raw contracts by signature year and by digits in the tax number.
SELECT 'anio_firma' AS perfil, year(@as_date(fecha_de_firma)) AS valor, count(*) AS n
FROM raw_contratos GROUP BY ALL
UNION ALL
SELECT 'digitos_nit', length(@digits(nit_entidad)), count(*) FROM raw_contratos GROUP BY ALL
