-- Buyers ranked each year by the share of their flags that fire.
WITH gathered AS (
    SELECT nit_entidad, anio, rf19_no_evaluable,
        [rf01_flag, rf02_flag, rf06_flag, rf08_flag, rf08_flag_preelectoral, (
            SELECT max(rf05_flag) FROM supplier_shares s
            WHERE s.nit_entidad = y.nit_entidad AND year(mes) = y.anio
        )]::INTEGER[] AS flags
    FROM buyer_year_metrics y
), scored AS (
    SELECT nit_entidad, anio, list_count(flags) AS n_evaluadas,
        ifnull(list_sum(flags), 0)::INTEGER AS n_activas,
        n_evaluadas > 0 AND NOT rf19_no_evaluable AS evaluable,
        CASE WHEN evaluable THEN n_activas / n_evaluadas END AS score
    FROM gathered
)
SELECT *, CASE WHEN evaluable
    THEN rank() OVER (PARTITION BY anio, evaluable ORDER BY score DESC, n_activas DESC)
END AS puesto
FROM scored
