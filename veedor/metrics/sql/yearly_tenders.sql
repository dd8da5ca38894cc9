-- Tender indicators per buyer and year.
SELECT nit_entidad, anio, count(rf01_single_bid) AS rf01_n_competitivos,
    count(nullif(rf01_single_bid, false)) AS rf01_n_single_bid,
    avg(rf01_single_bid::INTEGER) AS rf01_share
FROM tender_measures WHERE nit_entidad IS NOT NULL GROUP BY ALL
