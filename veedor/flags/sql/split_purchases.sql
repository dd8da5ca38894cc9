-- Periods in which a pair's small contracts pass the ceiling.
WITH small AS (
    SELECT DISTINCT id_contrato, nit_entidad, contratista_key, fecha_de_firma, sano
    FROM contract_rows WHERE sano > 0 AND sano <= 40000000
)
SELECT nit_entidad, contratista_key, fecha, count(*) AS n_contratos, sum(sano) AS valor,
    min(fecha_de_firma) AS primera_firma
FROM (SELECT DISTINCT nit_entidad, contratista_key, fecha_de_firma AS fecha FROM small)
JOIN small USING (nit_entidad, contratista_key)
WHERE fecha_de_firma BETWEEN fecha - 90 AND fecha
GROUP BY ALL HAVING n_contratos >= 3 AND valor > 40000000
