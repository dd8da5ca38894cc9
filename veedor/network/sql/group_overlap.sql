-- Rival consortia with members in common.
SELECT a AS grupo_a, b AS grupo_b, count(*) AS n_miembros_comunes,
    count(*) / (max(one.n_miembros + other.n_miembros) - count(*)) AS solapamiento, n_procesos
FROM consortium_members one JOIN consortium_members other USING (codigo_participante)
JOIN rival_bidders ON a = one.codigo_grupo AND b = other.codigo_grupo
GROUP BY ALL
