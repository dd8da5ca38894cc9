-- The newest row of each tender after all pulls, with a few typed values.
SELECT *, @canonical_nit(nit_entidad) AS buyer,
    @as_date(fecha_de_publicacion_del) AS published, @as_amount(precio_base) AS budget
FROM merged_tenders
