-- Companies' contracts, with the 90th percentile of their market.
SELECT *,
    CASE WHEN @cleaned(codigo_de_categoria_principal) || @cleaned(departamento) IS NOT NULL
        THEN round(quantile_cont(sano::DOUBLE, 0.9) OVER (
            PARTITION BY codigo_de_categoria_principal, departamento
        ), 3)
    END AS p90_mercado
FROM contract_rows
QUALIFY contratista_resuelto AND tipo_documento_contratista ILIKE '%nit%'
