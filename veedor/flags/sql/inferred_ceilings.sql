-- The best cut between small purchases and heavier procedures, by trying every cut on every amount.
WITH evidence AS (
    SELECT *, modalidad_de_contratacion = 'Mínima cuantía' AS small
    FROM (
        SELECT nit_entidad, anio, modalidad_de_contratacion, sano AS amount FROM contract_rows
        UNION ALL
        SELECT buyer, year(published), modalidad_de_contratacion, budget FROM pulled_tenders
    )
    WHERE @competitive(modalidad_de_contratacion) AND amount > 0 AND amount <= 500000000000
), cuts AS (
    SELECT nit_entidad, anio, count(*) FILTER (small) AS n_minima_cuantia,
        count(*) FILTER (NOT small) AS n_otras, techo,
        count(*) FILTER (small = (amount > techo)) AS n_discordantes
    FROM (SELECT DISTINCT nit_entidad, anio, amount AS techo FROM evidence WHERE small)
    JOIN evidence USING (nit_entidad, anio)
    GROUP BY ALL
), legal AS (
    SELECT year, step, step * wage AS allowed
    FROM unnest([28, 45, 65, 85, 100]) AS steps(step), (
        SELECT unnest(range(2015, 2027)) AS year, unnest([644350, 689455, 737717, 781242, 828116,
            877803, 908526, 1000000, 1160000, 1300000, 1423500, 1750905]) AS wage
    )
)
SELECT DISTINCT ON (nit_entidad, anio) cuts.*, step AS salarios_minimos,
    allowed::DECIMAL(24, 2) AS techo_legal, n_minima_cuantia >= 10 AS fiable
FROM cuts LEFT JOIN legal ON year = anio AND allowed >= techo
ORDER BY n_discordantes, techo, step
