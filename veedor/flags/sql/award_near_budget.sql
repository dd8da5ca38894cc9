-- Awards against their budget.
SELECT id_del_proceso, id_adjudicacion, nit_entidad, modalidad_de_contratacion, precio_base,
    valor_total_adjudicacion,
    CASE WHEN precio_base > 0 AND valor_total_adjudicacion > 0
        THEN valor_total_adjudicacion / precio_base END AS ratio,
    CASE WHEN ratio IS NULL THEN NULL
        WHEN 50::HUGEINT * valor_total_adjudicacion < 49::HUGEINT * precio_base THEN 'normal'
        WHEN valor_total_adjudicacion <= precio_base THEN 'pegado' ELSE 'superior' END AS banda,
    banda <> 'normal' AS rf03_flag
FROM tender_rows WHERE adjudicado AND @competitive(modalidad_de_contratacion)
