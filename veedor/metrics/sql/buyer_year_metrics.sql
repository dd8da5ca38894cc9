-- All buyer-year flags side by side.
WITH merged AS (
    SELECT nit_entidad, anio, any_value(COLUMNS(* EXCLUDE (nit_entidad, anio)))
    FROM (
        SELECT nit_entidad, anio, n_contratos, valor_total_sano FROM yearly_contracts
        UNION ALL BY NAME FROM single_bid_share
        UNION ALL BY NAME FROM direct_award_share
        UNION ALL BY NAME FROM supplier_concentration
        UNION ALL BY NAME FROM december_share
        UNION ALL BY NAME FROM pre_election_spike
        UNION ALL BY NAME FROM opacity_score
    )
    GROUP BY nit_entidad, anio
)
SELECT nit_entidad, anio, nombre_canonico AS nombre_entidad, departamento, orden,
    merged.* EXCLUDE (nit_entidad, anio) REPLACE (rf19_no_evaluable IS TRUE AS rf19_no_evaluable)
FROM merged LEFT JOIN buyers USING (nit_entidad)
