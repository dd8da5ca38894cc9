-- Consortium members with their weights.
SELECT *, count(*) OVER team AS n_miembros,
    bool_and((participacion >= 0) IS TRUE) OVER team
        AND sum(participacion) OVER team BETWEEN 99 AND 101 AS declarada,
    CASE WHEN declarada THEN participacion / sum(participacion) OVER team ELSE 1 / n_miembros END
        AS peso
FROM (
    SELECT codigo_grupo, codigo_participante, min(@canonical_nit(nit_participante)) AS nit,
        max(@as_amount(participacion)) AS participacion
    FROM raw_grupos WHERE codigo_participante IS NOT NULL GROUP BY ALL
)
WINDOW team AS (PARTITION BY codigo_grupo)
