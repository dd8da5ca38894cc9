-- Single bidding per municipality of the pilot department.
SELECT ciudad_entidad AS ciudad, count(*) AS n_competitivos,
    count(*) FILTER (single_bid) AS n_single_bid, avg(single_bid::INTEGER) AS share_single_bid,
    n_competitivos >= 80 AND 4 * n_single_bid >= 3 * n_competitivos AS destacado
FROM recent_tenders WHERE departamento = 'Boyacá' GROUP BY ciudad_entidad
