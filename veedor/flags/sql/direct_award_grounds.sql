-- Direct awards per buyer, year and legal ground.
SELECT nit_entidad, anio, @cleaned(justificacion_modalidad_de) AS causal, count(*) AS n_contratos,
    ifnull(sum(sano), 0) AS valor,
    valor / nullif(sum(valor) OVER (PARTITION BY nit_entidad, anio), 0) AS share,
    sum(valor) OVER (PARTITION BY anio, causal) / nullif(sum(valor) OVER (PARTITION BY anio), 0)
        AS share_nacional
FROM contract_rows WHERE nit_entidad IS NOT NULL AND es_directa
GROUP BY nit_entidad, anio, causal
