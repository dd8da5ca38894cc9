-- Each published document with the supplier that it resolves to.
SELECT * EXCLUDE (n_rows), documento_contratista IS NOT NULL AS contratista_resuelto,
    ifnull(tipo_documento_contratista, 'SIN_TIPO') || ':' || documento_contratista
        AS contratista_key,
    n_rows
FROM (
    SELECT tipodocproveedor, documento_proveedor,
        @cleaned(tipodocproveedor) AS tipo_documento_contratista,
        @canonical_document(tipodocproveedor, documento_proveedor) AS documento_contratista,
        count(*) AS n_rows
    FROM raw_contratos
    GROUP BY ALL
)
