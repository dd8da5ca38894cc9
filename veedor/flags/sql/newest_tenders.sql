-- The newest row of each tender, with a few typed values.
SELECT DISTINCT ON (id_del_proceso, if(id_del_proceso IS NULL, socrata_id, NULL))
    *, @canonical_nit(nit_entidad) AS buyer,
    @as_date(fecha_de_publicacion_del) AS published, @as_amount(precio_base) AS budget
FROM raw_procesos
ORDER BY socrata_updated_at DESC, socrata_id DESC
