-- The unmarked contracts of both platforms, with one supplier key for all types of tax number.
SELECT * REPLACE (
        if(tipo_documento_contratista ILIKE '%nit%', 'NIT:' || documento_contratista,
            contratista_key) AS contratista_key
    )
FROM (
    SELECT 'II' AS fuente, * FROM contract_rows
    UNION ALL BY NAME
    SELECT 'I' AS fuente, *, year(fecha_de_firma)::INTEGER AS anio,
        @direct(modalidad_de_contratacion) AS es_directa,
        if(valor_atipico, NULL, valor_del_contrato) AS sano,
        contratista_key IS NOT NULL AS contratista_resuelto
    FROM legacy_contracts ANTI JOIN bridge_twins USING (numero_de_constancia)
)
