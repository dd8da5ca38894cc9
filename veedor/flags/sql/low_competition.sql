-- Responses against those of the market.
SELECT id_del_proceso, codigo_principal_de_categoria AS categoria,
    departamento_entidad AS departamento, respuestas_al_procedimiento,
    count(*) OVER market AS n_mercado,
    quantile_cont(respuestas_al_procedimiento, 0.5) OVER market AS mediana,
    quantile_cont(respuestas_al_procedimiento, 0.25) OVER market AS p25,
    respuestas_al_procedimiento < p25 AS flag_proceso, mediana <= 2 AS flag_mercado
FROM tender_rows
WHERE adjudicado AND @competitive(modalidad_de_contratacion)
    AND respuestas_al_procedimiento IS NOT NULL
    AND @cleaned(categoria) IS NOT NULL AND @cleaned(departamento) IS NOT NULL
WINDOW market AS (PARTITION BY categoria, departamento)
