-- The most recently published tenders.
SELECT socrata_id, id_del_proceso, published AS fecha_de_publicacion, estado_resumen,
    row_number() OVER (ORDER BY published DESC NULLS LAST, socrata_id) AS posicion
FROM (SELECT *, @as_date(fecha_de_publicacion_del) AS published FROM raw_procesos)
QUALIFY posicion <= 20000
