-- Contracts and tenders per department.
SELECT departamento, count(*) - count(single_bid) AS n_contratos, ifnull(sum(capped), 0) AS valor,
    ifnull(sum(capped) FILTER (direct), 0) / nullif(valor, 0) AS share_directa,
    count(*) FILTER (documento_proveedor = 'No Definido') AS n_no_definido,
    count(*) FILTER (capped = 0) AS n_valor_cero, count(single_bid) AS n_competitivos,
    count(*) FILTER (single_bid) AS n_single_bid, avg(single_bid::INTEGER) AS share_single_bid
FROM (FROM recent_contracts UNION ALL BY NAME FROM recent_tenders)
GROUP BY departamento
