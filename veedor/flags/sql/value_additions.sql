-- Value added to each of the older platform's contracts.
SELECT uid, nit_entidad, contratista_key, valor_del_contrato, valor_adiciones,
    added / base AS pct_adicion,
    CASE WHEN base IS NOT NULL THEN @addition_grade(added, base) END AS nivel,
    CASE WHEN nit_entidad IS NOT NULL THEN sum(added) OVER buyer / sum(base) OVER buyer END
        AS pct_entidad,
    CASE WHEN contratista_key IS NOT NULL THEN sum(added) OVER seller / sum(base) OVER seller END
        AS pct_contratista
FROM (
    SELECT *, if(valor_del_contrato > 0 AND NOT valor_atipico, valor_adiciones, NULL) AS added,
        if(added IS NULL, NULL, valor_del_contrato) AS base
    FROM legacy_contracts
)
WINDOW buyer AS (PARTITION BY nit_entidad), seller AS (PARTITION BY contratista_key)
