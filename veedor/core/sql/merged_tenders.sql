-- The newest row of each tender, and of each row id without a tender id, after all pulls.
SELECT DISTINCT ON (id_del_proceso, if(id_del_proceso IS NULL, socrata_id, NULL))
    * EXCLUDE (recibido_en)
FROM (FROM raw_procesos UNION ALL BY NAME FROM delta_procesos)
ORDER BY socrata_updated_at DESC, socrata_id DESC, recibido_en DESC NULLS LAST
