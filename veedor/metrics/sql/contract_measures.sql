-- What is measured per contract, before any threshold applies.
SELECT id_contrato, nit_entidad, departamento, anio, contratista_key, modalidad_de_contratacion,
    tipo_de_contrato, es_directa, valor_del_contrato AS valor, valor_atipico,
    fecha_de_fin - fecha_de_inicio - ifnull(dias_adicionados, 0) AS plazo_original_dias,
    ifnull(dias_adicionados, 0) / nullif(greatest(plazo_original_dias, 0), 0) AS rf11_pct_prorroga
FROM contract_rows WHERE nit_entidad IS NOT NULL
