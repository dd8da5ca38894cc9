-- Every pair of bidders with the number of tenders in which both bid.
SELECT one.codigo_proveedor AS a, other.codigo_proveedor AS b, count(*) AS n_procesos
FROM distinct_bids one JOIN distinct_bids other USING (id_procedimiento)
WHERE a < b GROUP BY ALL
