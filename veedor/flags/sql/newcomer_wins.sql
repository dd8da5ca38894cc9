-- Companies with large wins in the year after their first contract.
WITH debuts AS (
    SELECT documento_contratista, min(fecha_de_firma) AS primer_contrato
    FROM (FROM contract_rows UNION ALL BY NAME FROM legacy_contracts)
    WHERE tipo_documento_contratista ILIKE '%nit%' AND fecha_de_firma >= '1990-01-01'
    GROUP BY ALL
)
SELECT documento_contratista, primer_contrato, count(*) AS n_grandes, sum(sano) AS valor_grandes,
    min(fecha_de_firma - primer_contrato) AS dias_al_primero
FROM company_contracts JOIN debuts USING (documento_contratista)
WHERE fecha_de_firma - primer_contrato BETWEEN 0 AND 364 AND sano > p90_mercado
GROUP BY ALL
