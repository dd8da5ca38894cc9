-- Contracts in the three bands at the ceiling.
SELECT nit_entidad, count(*) FILTER (sano <= 36000000) AS n_inferior,
    count(*) FILTER (sano > 36000000 AND sano <= 40000000) AS n_justo_debajo,
    count(*) FILTER (sano > 40000000) AS n_superior,
    n_justo_debajo / nullif((n_inferior + n_superior) / 2, 0) AS exceso
FROM contract_rows
WHERE nit_entidad IS NOT NULL AND (es_directa OR modalidad_de_contratacion = 'Mínima cuantía')
    AND sano > 32000000 AND sano <= 44000000
GROUP BY nit_entidad
