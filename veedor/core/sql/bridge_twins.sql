-- For each record of the older platform, the current contract that it duplicates.
WITH bridge AS (
    SELECT origen, numero_del_contrato, @canonical_nit(nit_de_la_entidad) AS buyer,
        @canonical_document(tipo_documento_proveedor, documento_proveedor) AS seller,
        @as_date(fecha_de_firma_del_contrato) AS signed, @as_amount(valor_contrato) AS amount
    FROM raw_integrado
)
SELECT older.numero_del_contrato AS numero_de_constancia, min(newer.numero_del_contrato) AS twin
FROM bridge older JOIN bridge newer USING (buyer, seller, signed, amount)
WHERE older.origen = 'I' AND newer.origen = 'II' AND amount > 0
    AND newer.numero_del_contrato IN (SELECT id_contrato FROM contract_rows)
GROUP BY ALL
