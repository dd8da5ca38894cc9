-- Rival bidders that are also partners.
SELECT a AS codigo_a, b AS codigo_b, count(*) AS n_grupos, n_procesos
FROM consortium_members one JOIN consortium_members other USING (codigo_grupo)
JOIN rival_bidders ON a = one.codigo_participante AND b = other.codigo_participante
GROUP BY ALL
