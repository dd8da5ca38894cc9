-- Contract indicators per buyer and year.
SELECT nit_entidad, anio, count(*) AS n_contratos, sum(sano) AS valor_total_sano,
    avg(direct) AS rf02_pct_directa_n,
    sum(direct * sano) / nullif(sum(sano), 0) AS rf02_pct_directa_valor,
    avg(strictly) AS rf02_pct_directa_n_estricta,
    sum(strictly * sano) / nullif(sum(sano), 0) AS rf02_pct_directa_valor_estricta,
    sum(december * sano) / nullif(sum(sano), 0) AS rf08_pct_diciembre
FROM (
    SELECT *, if(es_directa, 1, 0) AS direct, if(month(fecha_de_firma) = 12, 1, 0) AS december,
        if(es_directa AND tipo_de_contrato <> 'Prestación de servicios', 1, 0) AS strictly
    FROM contract_rows WHERE nit_entidad IS NOT NULL
)
GROUP BY ALL
