-- Single bidding per scope and procedure type.
SELECT ambito, modalidad_de_contratacion AS modalidad, count(*) AS n_competitivos,
    count(*) FILTER (single_bid) AS n_single_bid, avg(single_bid::INTEGER) AS share_single_bid
FROM recent_tenders, unnest(['nacional', 'Boyacá', 'Magdalena', 'Antioquia']) AS scopes(ambito)
WHERE ambito IN ('nacional', departamento) GROUP BY ALL
