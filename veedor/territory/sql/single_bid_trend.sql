-- Single bidding per department and year.
SELECT departamento, anio, count(*) AS n_competitivos, avg(single_bid::INTEGER) AS share_single_bid,
    (SELECT avg(single_bid::INTEGER) FROM recent_tenders WHERE anio = t.anio) AS share_nacional,
    (
        SELECT avg(single_bid::INTEGER) FROM recent_tenders
        WHERE anio = t.anio - 1 AND departamento = t.departamento
    ) AS share_anio_anterior,
    count(*) FILTER (amount > 500000000) AS n_grandes,
    avg(single_bid::INTEGER) FILTER (amount > 500000000) AS share_grandes
FROM recent_tenders t GROUP BY departamento, anio
