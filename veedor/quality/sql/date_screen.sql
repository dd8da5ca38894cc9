-- Signature dates by verdict.
WITH signatures(tabla, written) AS (
    SELECT 'raw_contratos', fecha_de_firma FROM raw_contratos
    UNION ALL SELECT 'raw_legado', fecha_de_firma_del_contrato FROM raw_legado
    UNION ALL SELECT 'raw_integrado', fecha_de_firma_del_contrato FROM raw_integrado
)
SELECT tabla,
    CASE WHEN signed < '1990-01-01' THEN 'antigua' WHEN signed > '2046-07-01' THEN 'futura'
        WHEN signed IS NOT NULL THEN 'valida' WHEN written IS NULL THEN 'nula' ELSE 'ilegible'
    END AS estado,
    count(*) AS n, min(signed) AS primera, max(signed) AS ultima
FROM (SELECT *, @as_date(written) AS signed FROM signatures)
GROUP BY ALL
