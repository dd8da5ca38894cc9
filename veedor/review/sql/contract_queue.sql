-- Each contract beside the flags that the single jobs give for rows with its very values.
WITH flagged AS (
    SELECT id_contrato, nit_entidad, contratista_key, fecha_de_firma, valor_del_contrato,
        urlproceso,
        (SELECT bool_or(rf01_single_bid) FROM tender_metrics t WHERE t.notice_uid = c.notice_uid)
            AS rf01_flag,
        (
            SELECT bool_or(50::HUGEINT * valor_total_adjudicacion >= 49::HUGEINT * precio_base)
            FROM tender_rows t
            WHERE t.notice_uid = c.notice_uid AND precio_base > 0 AND valor_total_adjudicacion > 0
                AND adjudicado AND @competitive(t.modalidad_de_contratacion)
        ) AS rf03_flag,
        (
            SELECT rf05_flag FROM supplier_shares s
            WHERE s.nit_entidad = c.nit_entidad AND s.contratista_key = c.contratista_key
                AND mes = date_trunc('month', c.fecha_de_firma)
        ) AS rf05_flag,
        (
            SELECT DISTINCT rf11_flag FROM contract_metrics m
            WHERE m.nit_entidad = c.nit_entidad AND m.tipo_de_contrato = c.tipo_de_contrato
                AND plazo_original_dias
                    = c.fecha_de_fin - c.fecha_de_inicio - ifnull(c.dias_adicionados, 0)
                AND round(rf11_pct_prorroga * plazo_original_dias) = ifnull(c.dias_adicionados, 0)
        ) AS rf11_flag,
        (
            SELECT DISTINCT rf12_flag FROM award_contract_gap g
            WHERE g.notice_uid = c.notice_uid
                AND g.modalidad_de_contratacion IS NOT DISTINCT FROM c.modalidad_de_contratacion
                AND g.valor_del_contrato IS NOT DISTINCT FROM c.valor_del_contrato
                AND gap_dias IS NOT DISTINCT FROM c.fecha_de_firma - awarded
        ) AS rf12_flag,
        (
            SELECT DISTINCT y.rf13_flag FROM young_company_wins y
            JOIN company_contracts o
                USING (documento_contratista, fecha_de_firma, valor_del_contrato, p90_mercado)
            WHERE o.contratista_key = c.contratista_key AND o.fecha_de_firma = c.fecha_de_firma
                AND o.sano = c.sano AND o.departamento = c.departamento
                AND o.codigo_de_categoria_principal = c.codigo_de_categoria_principal
        ) AS rf13_flag,
        (
            SELECT rf19_no_evaluable FROM buyer_year_metrics b
            WHERE b.nit_entidad = c.nit_entidad AND b.anio IS NOT DISTINCT FROM c.anio
        ) OR nit_entidad IS NULL AS entidad_opaca
    FROM contract_rows c LEFT JOIN (
        SELECT notice_uid AS notice, min(fecha_adjudicacion) AS awarded
        FROM tender_rows WHERE adjudicado GROUP BY ALL
    ) ON notice = c.notice_uid
)
SELECT * EXCLUDE (entidad_opaca, flags), list_count(flags) AS n_evaluadas,
    len([f FOR f IN flags IF f]) AS n_activas, entidad_opaca,
    CASE WHEN n_activas >= 3 THEN true WHEN entidad_opaca OR n_evaluadas < 3 THEN NULL
        ELSE false END AS revisar
FROM (
    SELECT *, [rf01_flag, rf03_flag, rf05_flag, rf11_flag, rf12_flag, rf13_flag] AS flags
    FROM flagged
)
