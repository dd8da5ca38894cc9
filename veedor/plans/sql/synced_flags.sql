-- The buyer-year table of the snapshot against a fresh one from the merged tables.
-- replace: raw_contratos with merged_contracts
-- replace: raw_procesos with merged_tenders
-- replace: flags_at_start with raised_flags
SELECT coalesce(a.nit_entidad, b.nit_entidad) AS nit_entidad, coalesce(a.anio, b.anio) AS anio,
    a.n_contratos AS n_contratos_antes, b.n_contratos AS n_contratos_despues,
    a.rf01_n_competitivos AS n_competitivos_antes, b.rf01_n_competitivos AS n_competitivos_despues,
    a.valor_total_sano AS valor_antes, b.valor_total_sano AS valor_despues,
    [f FOR f IN ifnull(b.raised, []) IF NOT list_contains(ifnull(a.raised, []), f)]
        AS banderas_nuevas,
    [f FOR f IN ifnull(a.raised, []) IF NOT list_contains(ifnull(b.raised, []), f)]
        AS banderas_retiradas
FROM flags_at_start a
FULL JOIN raised_flags b ON a.nit_entidad = b.nit_entidad AND a.anio IS NOT DISTINCT FROM b.anio
