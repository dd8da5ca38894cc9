-- The older platform's signed contracts.
SELECT uid, numero_de_constancia, nit_entidad, tipo_documento_contratista, documento_contratista,
    ifnull(tipo_documento_contratista, 'SIN_TIPO') || ':' || documento_contratista
        AS contratista_key,
    modalidad_de_contratacion, tipo_de_contrato,
    CASE WHEN signed BETWEEN '1990-01-01' AND '2046-07-01' THEN signed END AS fecha_de_firma,
    CASE WHEN loaded BETWEEN '1990-01-01' AND '2046-07-01' THEN loaded END AS fecha_de_cargue,
    @as_amount(cuantia_contrato) AS valor_del_contrato,
    @as_amount(valor_total_de_adiciones) AS valor_adiciones,
    (valor_del_contrato > 500000000000) IS TRUE AS valor_atipico
FROM (
    SELECT DISTINCT *, @canonical_nit(nit_de_la_entidad) AS nit_entidad,
        @cleaned(tipo_identifi_del_contratista) AS tipo_documento_contratista,
        @canonical_document(tipo_identifi_del_contratista, identificacion_del_contratista)
            AS documento_contratista,
        @as_date(fecha_de_firma_del_contrato) AS signed, @as_date(fecha_de_cargue) AS loaded
    FROM raw_legado
    WHERE estado_del_proceso IN ('Celebrado', 'Liquidado', 'Terminado sin liquidar')
)
