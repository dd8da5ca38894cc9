-- Time added to each of the older platform's contracts.
WITH terms AS (
    SELECT uid, @canonical_nit(nit_de_la_entidad) AS nit_entidad, tipo_de_contrato,
        CASE WHEN least(starts, ends) >= '1990-01-01' AND greatest(starts, ends) <= '2046-07-01'
            THEN ends - starts END AS plazo_dias,
        30::BIGINT * ifnull(@as_integer(tiempo_adiciones_en_meses), 0)
            + ifnull(@as_integer(tiempo_adiciones_en_dias), 0) AS prorroga_dias,
        CASE WHEN plazo_dias > 0 THEN prorroga_dias / plazo_dias END AS pct_prorroga
    FROM (
        SELECT DISTINCT *, @as_date(fecha_ini_ejec_contrato) AS starts,
            @as_date(fecha_fin_ejec_contrato) AS ends
        FROM raw_legado
        WHERE estado_del_proceso IN ('Celebrado', 'Liquidado', 'Terminado sin liquidar')
    )
)
SELECT *, CASE WHEN p90_tipo IS NOT NULL THEN pct_prorroga > 0.5 AND pct_prorroga > p90_tipo END
    AS rf11_flag
FROM terms LEFT JOIN (
    SELECT tipo_de_contrato, quantile_cont(pct_prorroga, 0.9) AS p90_tipo FROM terms GROUP BY ALL
) USING (tipo_de_contrato)
