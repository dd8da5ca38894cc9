-- The supplier master.
WITH spelt AS (
    SELECT contratista_key,
        first(spelling ORDER BY uses DESC, used DESC NULLS LAST, spelling) AS favourite,
        array_agg(spelling ORDER BY uses DESC, spelling) AS seen
    FROM (
        SELECT contratista_key, nombre_contratista AS spelling, count(*) AS uses,
            max(fecha_de_firma) AS used
        FROM contract_rows WHERE nombre_contratista IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT min(tipo_documento_contratista) AS tipo_documento, min(documento_contratista) AS documento,
    contratista_key, favourite AS nombre_canonico, seen AS nombres_vistos, count(*) AS n_contratos,
    count(DISTINCT nit_entidad) AS n_entidades, sum(valor_del_contrato) AS valor_total,
    sum(sano) AS valor_total_sano, min(fecha_de_firma) AS primer_contrato,
    max(fecha_de_firma) AS ultimo_contrato
FROM contract_rows LEFT JOIN spelt USING (contratista_key)
WHERE contratista_resuelto
GROUP BY ALL
