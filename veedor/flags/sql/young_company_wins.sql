-- Each company's contracts against its age.
WITH founded AS (
    SELECT nit, min(registered) AS fecha_constitucion
    FROM (SELECT *, try_strptime(fecha_matricula, '%Y%m%d')::DATE AS registered FROM raw_matriculas)
    WHERE clase_identificacion = 'NIT' AND strftime(registered, '%Y%m%d') = fecha_matricula
        AND registered BETWEEN '1900-01-01' AND '2026-07-01'
    GROUP BY nit
)
SELECT id_contrato, documento_contratista, fecha_de_firma, valor_del_contrato, fecha_constitucion,
    fecha_de_firma - fecha_constitucion AS edad_dias, p90_mercado,
    CASE WHEN edad_dias + sano + p90_mercado IS NOT NULL
        THEN edad_dias < 365 AND sano > p90_mercado END AS rf13_flag
FROM company_contracts LEFT JOIN founded ON nit = documento_contratista
