-- Each published buyer tax number with its canonical form.
SELECT raw_nit, nit, CASE WHEN length(nit) = 9 THEN @check_digit(nit) END AS check_digit, n_rows
FROM (
    SELECT nit_entidad AS raw_nit, @canonical_nit(nit_entidad) AS nit, count(*) AS n_rows
    FROM (SELECT nit_entidad FROM raw_contratos UNION ALL SELECT nit_entidad FROM raw_procesos)
    WHERE nit_entidad IS NOT NULL
    GROUP BY ALL
)
