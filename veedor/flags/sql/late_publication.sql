-- Late publication per buyer, counting the working days one by one.
SELECT nit_entidad, count(*) AS n_contratos, count(*) FILTER (working_days > 3) AS n_tardios,
    n_tardios / n_contratos AS share_tardios,
    median(least(730, greatest(-730, delay))) AS mediana_dias
FROM (
    SELECT nit_entidad, fecha_de_cargue - fecha_de_firma AS delay, len([
        moment FOR moment IN generate_series(fecha_de_firma + 1, fecha_de_cargue, INTERVAL 1 DAY)
        IF isodow(moment) <= 5
    ]) AS working_days
    FROM legacy_contracts
)
WHERE nit_entidad IS NOT NULL AND delay IS NOT NULL
GROUP BY nit_entidad
