-- The anchor figures from the metrics layer.
WITH bids AS (
    SELECT departamento_entidad AS place, 100 * rf01_single_bid::INTEGER AS pct
    FROM tender_measures WHERE anio >= 2022
), spend AS (
    FROM contract_measures WHERE anio >= 2022 AND departamento = 'Boyacá' AND NOT valor_atipico
), figures(anchor, got, expected) AS (
    SELECT 'boyaca_sb_pct', avg(pct), 54.7 FROM bids WHERE place = 'Boyacá'
    UNION ALL SELECT 'narino_sb_pct', avg(pct), 9.4 FROM bids WHERE place = 'Nariño'
    UNION ALL SELECT 'nacional_sb_pct', avg(pct), 27 FROM bids
    UNION ALL SELECT 'boyaca_valor_bn_sano', sum(valor) / 1e12, 14.1 FROM spend
    UNION ALL SELECT 'boyaca_directa_pct_sano',
        100 * sum(if(es_directa, valor, NULL)) / nullif(sum(valor), 0), 34.7 FROM spend
)
SELECT anchor, round(got, 1) AS got, expected::DOUBLE AS expected FROM figures
