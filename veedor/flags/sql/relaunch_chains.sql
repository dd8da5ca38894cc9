-- Chains of relaunched tenders, by walking from each attempt to the next.
WITH RECURSIVE launches AS (
    SELECT id_del_proceso, buyer AS nit_entidad, published AS fecha_de_publicacion,
        budget AS precio_base,
        list_has_any([estado_del_procedimiento, estado_resumen], ['Cancelado', 'Desierto'])
            AND awarded IS NOT TRUE AS fallido,
        CASE WHEN awarded AND @competitive(modalidad_de_contratacion) THEN (
            1 IN (@as_integer(proveedores_unicos_con), @as_integer(respuestas_al_procedimiento))
        ) IS TRUE END AS single_bid,
        concat_ws('|', @folded_name(title), @folded_name(description)) AS wording,
        concat_ws('|', buyer, wording, @cleaned(codigo_principal_de_categoria)) AS purchase
    FROM (
        SELECT *, @cleaned(nombre_del_procedimiento) AS title, @as_boolean(adjudicado) AS awarded,
            @cleaned(descripci_n_del_procedimiento) AS description
        FROM pulled_tenders WHERE id_del_proceso IS NOT NULL
    )
    WHERE ifnull(estado_del_procedimiento, '') <> 'Borrador' AND wording NOT IN ('', '|')
        AND buyer IS NOT NULL AND published IS NOT NULL
), attempts AS (
    SELECT purchase, fecha_de_publicacion, min(id_del_proceso) AS opener,
        bool_and(fallido) AS failed,
        lead(fecha_de_publicacion) OVER (PARTITION BY purchase ORDER BY fecha_de_publicacion)
            AS later,
        if(failed AND later - fecha_de_publicacion <= 180, later, NULL) AS relaunched
    FROM launches GROUP BY purchase, fecha_de_publicacion
), walk AS (
    SELECT purchase, fecha_de_publicacion, relaunched, opener AS cadena, NULL::BIGINT AS gap, 1 AS n
    FROM attempts a
    WHERE relaunched IS NOT NULL AND NOT EXISTS (
        FROM attempts b WHERE b.purchase = a.purchase AND b.relaunched = a.fecha_de_publicacion
    )
    UNION ALL
    SELECT a.purchase, a.fecha_de_publicacion, a.relaunched, cadena,
        a.fecha_de_publicacion - walk.fecha_de_publicacion, n + 1
    FROM walk JOIN attempts a
        ON a.purchase = walk.purchase AND a.fecha_de_publicacion = walk.relaunched
)
SELECT launches.* EXCLUDE (wording, purchase), cadena, gap AS dias_desde_anterior, n AS intento,
    max(n) OVER (PARTITION BY cadena) AS n_intentos
FROM launches JOIN walk USING (purchase, fecha_de_publicacion)
