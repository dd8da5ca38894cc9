-- The lines of each buyer's latest plan version per year.
SELECT DISTINCT *
FROM (
    SELECT @canonical_nit(nit_entidad) AS nit_entidad, @as_integer(annio) AS anio,
        @as_integer(version_del_paa) AS version, id_linea, categorias_unspsc,
        @as_amount(valor_total_esperado) AS valor_total_esperado, procesos_relacionados
    FROM raw_plan
)
WHERE nit_entidad IS NOT NULL AND anio IS NOT NULL
QUALIFY version = max(version) OVER (PARTITION BY nit_entidad, anio)
