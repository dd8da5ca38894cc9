-- Periods in which a buyer's small purchases of one product family pass the ceiling.
WITH small AS (
    SELECT DISTINCT id_contrato, nit_entidad, fecha_de_firma, sano,
        nullif(regexp_extract(codigo_de_categoria_principal, '(^|\D)(\d{4})\d{4}(\D|$)', 2), '')
            AS familia
    FROM contract_rows
    WHERE sano > 0 AND sano <= 40000000 AND modalidad_de_contratacion = 'Mínima cuantía'
)
SELECT nit_entidad, familia, fecha, count(*) AS n_contratos, sum(sano) AS valor,
    min(fecha_de_firma) AS primera_firma
FROM (SELECT DISTINCT nit_entidad, familia, fecha_de_firma AS fecha FROM small)
JOIN small USING (nit_entidad, familia)
WHERE fecha_de_firma BETWEEN fecha - 90 AND fecha
GROUP BY ALL HAVING n_contratos >= 3 AND valor > 40000000
