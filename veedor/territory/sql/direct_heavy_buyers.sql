-- Direct awards per buyer in the candidate departments.
SELECT departamento, nombre_entidad, count(*) AS n, sum(capped) AS valor,
    count(*) FILTER (direct) AS n_directa, sum(if(direct, capped, 0)) AS valor_directa,
    valor_directa / nullif(valor, 0) AS share_directa
FROM recent_contracts
WHERE departamento IN ('Boyacá', 'Magdalena', 'Antioquia') AND capped IS NOT NULL
GROUP BY departamento, nombre_entidad
