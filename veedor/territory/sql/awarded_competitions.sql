-- Raw tenders that are competitive and awarded.
SELECT *, ifnull(nullif(departamento_entidad, ''), 'SIN_DEPTO') AS departamento,
    (1 IN (@as_integer(proveedores_unicos_con), @as_integer(respuestas_al_procedimiento))) IS TRUE
        AS single_bid,
    year(@as_date(fecha_de_publicacion_del)) AS anio, @as_amount(valor_total_adjudicacion) AS amount
FROM raw_procesos WHERE adjudicado = 'Si' AND @competitive(modalidad_de_contratacion)
