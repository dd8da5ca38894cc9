-- The per-tender flags.
SELECT t.*,
    CASE WHEN rf07_dias < low.cutoff THEN 'corta' WHEN rf07_dias > high.cutoff THEN 'larga' END
        AS rf07_ventana
FROM tender_measures t
LEFT JOIN cutoffs low
    ON low.umbral = 'rf07_ventana.p05' AND low.grupo = modalidad_de_contratacion || '|' || anio
LEFT JOIN cutoffs high
    ON high.umbral = 'rf07_ventana.p95' AND high.grupo = modalidad_de_contratacion || '|' || anio
