-- The confirmed sole bidders of each buyer.
WITH single AS (
    SELECT *, count(*) OVER (PARTITION BY nit_entidad) AS n_single_bid_entidad
    FROM (SELECT DISTINCT nit_entidad, id_del_proceso FROM tender_measures WHERE rf01_single_bid)
    WHERE nit_entidad IS NOT NULL AND id_del_proceso IS NOT NULL
), lone AS (
    FROM distinct_bids QUALIFY count(*) OVER (PARTITION BY id_procedimiento) = 1
)
SELECT nit_entidad, codigo_proveedor, count(*) AS n_procesos, n_single_bid_entidad,
    n_procesos / n_single_bid_entidad AS share,
    rank() OVER (PARTITION BY nit_entidad ORDER BY n_procesos DESC) AS puesto
FROM single JOIN lone ON id_procedimiento = id_del_proceso
GROUP BY nit_entidad, codigo_proveedor, n_single_bid_entidad
