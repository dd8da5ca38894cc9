-- Bunching and splits against each buyer-year's ceiling, by joining each day to its period.
WITH bounded AS (
    SELECT c.*, if(fiable, i.techo, 40000000)::DECIMAL(24, 2) AS techo,
        fiable IS TRUE AS techo_estimado,
        es_directa OR modalidad_de_contratacion = 'Mínima cuantía' AS light
    FROM contract_rows c LEFT JOIN inferred_ceilings i USING (nit_entidad, anio)
    WHERE nit_entidad IS NOT NULL AND anio IS NOT NULL
), years AS (
    SELECT nit_entidad, anio, techo, techo_estimado,
        count(*) FILTER (light AND 10 * sano > 9 * techo AND sano <= techo) AS n_justo_debajo,
        2 * n_justo_debajo / nullif(
            count(*) FILTER (light AND 10 * sano > 8 * techo AND 10 * sano <= 11 * techo)
            - n_justo_debajo, 0
        ) AS exceso
    FROM bounded GROUP BY nit_entidad, anio, techo, techo_estimado
), small AS (
    SELECT DISTINCT id_contrato, nit_entidad, contratista_key, fecha_de_firma, anio, sano, techo
    FROM bounded WHERE sano > 0 AND sano <= techo
), splits AS (
    SELECT nit_entidad, contratista_key, fecha
    FROM (
        SELECT DISTINCT nit_entidad, contratista_key, fecha_de_firma AS fecha, techo AS bound
        FROM small
    )
    JOIN small USING (nit_entidad, contratista_key)
    WHERE fecha_de_firma BETWEEN fecha - 90 AND fecha
    GROUP BY nit_entidad, contratista_key, fecha, bound HAVING count(*) >= 3 AND sum(sano) > bound
), counted AS (
    SELECT nit_entidad, year(fecha) AS anio, count(*) AS n, count(DISTINCT contratista_key) AS firms
    FROM splits GROUP BY ALL
), summed AS (
    SELECT nit_entidad, anio, sum(sano) AS amount
    FROM small c
    WHERE EXISTS (
        FROM splits s WHERE s.nit_entidad = c.nit_entidad AND s.contratista_key = c.contratista_key
            AND c.fecha_de_firma BETWEEN s.fecha - 90 AND s.fecha
    )
    GROUP BY ALL
)
SELECT years.*, ifnull(n, 0) AS n_fraccionamientos, ifnull(firms, 0) AS n_contratistas,
    ifnull(amount, 0) AS valor_fraccionado
FROM years LEFT JOIN counted USING (nit_entidad, anio) LEFT JOIN summed USING (nit_entidad, anio)
