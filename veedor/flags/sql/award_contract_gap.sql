-- Gaps between each contract and its award.
SELECT id_contrato, notice_uid, modalidad_de_contratacion, valor_del_contrato, valor_adjudicado,
    CASE WHEN sano > 0 AND valor_adjudicado > 0
        THEN (sano - valor_adjudicado) / valor_adjudicado END AS gap_valor,
    fecha_de_firma - awarded AS gap_dias,
    CASE WHEN modalidad_de_contratacion IS NOT NULL
        THEN quantile_cont(gap_dias, 0.95) OVER (PARTITION BY modalidad_de_contratacion)
    END AS p95_dias,
    CASE WHEN gap_valor IS NOT NULL THEN 10 * abs(sano - valor_adjudicado) > valor_adjudicado END
        OR gap_dias > round(p95_dias, 9) AS rf12_flag
FROM contract_rows JOIN (
    SELECT notice_uid, max(valor_total_adjudicacion) AS valor_adjudicado,
        min(fecha_adjudicacion) AS awarded
    FROM tender_rows WHERE adjudicado GROUP BY ALL
) USING (notice_uid)
