-- The rush before each ban, per buyer.
SELECT nit_entidad, year(ban)::INTEGER AS anio,
    (sum(if(fecha_de_firma >= ban - INTERVAL 2 MONTH, sano, 0)) / 2) / nullif(sum(sano) / 12, 0)
        AS rf08_ratio_preelectoral
FROM contract_rows, unnest(['2018-01-27', '2022-01-29', '2026-01-31']::DATE[]) AS bans(ban)
WHERE nit_entidad IS NOT NULL AND sano IS NOT NULL AND es_directa
    AND fecha_de_firma BETWEEN ban - INTERVAL 1 YEAR AND ban - 1
GROUP BY nit_entidad, ban
