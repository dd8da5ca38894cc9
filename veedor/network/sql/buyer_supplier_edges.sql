-- One row per buyer and resolved supplier.
SELECT nit_entidad, contratista_key, count(*) AS n_contratos,
    count(*) FILTER (es_directa) AS n_directos, sum(sano) AS valor_sano,
    min(fecha_de_firma) AS primer_contrato, max(fecha_de_firma) AS ultimo_contrato
FROM contract_rows WHERE nit_entidad IS NOT NULL AND contratista_resuelto GROUP BY ALL
