-- Both platforms' contracts, with the older one's duplicates marked.
SELECT 'I' AS fuente, uid AS id_contrato, nit_entidad, contratista_key, fecha_de_firma,
    valor_del_contrato, twin AS duplicado_de
FROM legacy_contracts LEFT JOIN bridge_twins USING (numero_de_constancia)
UNION ALL
SELECT 'II', id_contrato, nit_entidad, contratista_key, fecha_de_firma, valor_del_contrato, NULL
FROM contract_rows
