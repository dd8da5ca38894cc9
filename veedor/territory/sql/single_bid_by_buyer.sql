-- Single bidding per buyer in the candidate departments.
SELECT departamento, entidad, count(*) AS n_competitivos,
    count(*) FILTER (single_bid) AS n_single_bid, avg(single_bid::INTEGER) AS share_single_bid,
    sum(amount) AS valor_adjudicado
FROM recent_tenders WHERE departamento IN ('Boyacá', 'Magdalena', 'Antioquia') GROUP BY ALL
