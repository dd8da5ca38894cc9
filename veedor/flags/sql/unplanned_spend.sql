-- Spend without a plan line, by trying every line on every contract.
WITH lines AS (
    SELECT nit_entidad, anio, valor_total_esperado AS expected,
        list_distinct([@cleaned(item) FOR item IN split(categorias_unspsc, ';')]) AS categories,
        list_distinct([@cleaned(item) FOR item IN split(procesos_relacionados, ';')]) AS notices
    FROM latest_plans
), judged AS (
    SELECT nit_entidad, anio, sano, EXISTS (
        FROM lines WHERE lines.nit_entidad = c.nit_entidad AND lines.anio = c.anio AND (
            list_contains(notices, notice_uid)
            OR ifnull(len(notices), 0) = 0
                AND list_contains(categories, codigo_de_categoria_principal)
                AND expected BETWEEN sano * 0.5 AND sano * 2
        )
    ) AS planned
    FROM contract_rows c WHERE nit_entidad IS NOT NULL AND anio IS NOT NULL AND sano > 0
), budgets AS (
    SELECT nit_entidad, anio, true AS present, sum(expected) AS valor_planeado
    FROM lines GROUP BY ALL
)
SELECT nit_entidad, anio, sum(sano) AS valor_contratado,
    sum(if(planned, 0, sano)) AS valor_sin_plan,
    valor_sin_plan / valor_contratado AS share_sin_plan, present IS TRUE AS tiene_plan,
    valor_planeado, valor_contratado / nullif(valor_planeado, 0) AS ratio_ejecucion
FROM judged LEFT JOIN budgets USING (nit_entidad, anio)
GROUP BY nit_entidad, anio, present, valor_planeado
