-- The anchor figures from the raw tables.
WITH bids AS (
    SELECT departamento_entidad AS place, if(single_bid, 100, 0) AS pct
    FROM awarded_competitions WHERE fecha_de_publicacion_del >= '2022-01-01'
), spend AS (
    SELECT @as_amount(valor_del_contrato) AS valor, @direct(modalidad_de_contratacion) AS direct
    FROM raw_contratos WHERE fecha_de_firma >= '2022-01-01' AND departamento = 'Boyacá'
), figures(anchor, got, expected) AS (
    SELECT 'boyaca_competitivos', count(*), 19736 FROM bids WHERE place = 'Boyacá'
    UNION ALL SELECT 'boyaca_sb_pct', avg(pct), 54.7 FROM bids WHERE place = 'Boyacá'
    UNION ALL SELECT 'narino_sb_pct', avg(pct), 9.4 FROM bids WHERE place = 'Nariño'
    UNION ALL SELECT 'nacional_sb_pct', avg(pct), 27 FROM bids
    UNION ALL SELECT 'boyaca_valor_bn', sum(valor) / 1e12, 14.1 FROM spend
    UNION ALL SELECT 'boyaca_directa_pct',
        100 * sum(if(direct, valor, NULL)) / nullif(sum(valor), 0), 34.7 FROM spend
)
SELECT anchor, round(got, 1) AS got, expected::DOUBLE AS expected FROM figures
