-- Trailing twelve-month shares per beneficiary.
WITH counts AS (
    SELECT DISTINCT nit_entidad, date_trunc('month', fecha_de_firma)::DATE AS mes,
        count(*) OVER (PARTITION BY nit_entidad ORDER BY mes RANGE INTERVAL 11 MONTHS PRECEDING)
            AS n_contratos_entidad_12m
    FROM contract_rows WHERE sano > 0
)
SELECT nit_entidad, beneficiario, mes,
    sum(valor) OVER (
        PARTITION BY nit_entidad, beneficiario ORDER BY mes RANGE INTERVAL 11 MONTHS PRECEDING
    ) AS valor_12m,
    valor_12m / sum(valor) OVER (
        PARTITION BY nit_entidad ORDER BY mes RANGE INTERVAL 11 MONTHS PRECEDING
    ) AS share,
    n_contratos_entidad_12m,
    CASE WHEN n_contratos_entidad_12m >= 20 THEN share - 0.4 > 1e-9 END AS rf05_flag
FROM beneficiary_spend JOIN counts USING (nit_entidad, mes)
QUALIFY beneficiario IS NOT NULL
