-- The newest version of each contract that has an id.
FROM merged_contracts WHERE id_contrato IS NOT NULL
