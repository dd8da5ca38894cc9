-- Monthly spend per buyer and real beneficiary.
SELECT nit_entidad, date_trunc('month', fecha_de_firma)::DATE AS mes,
    if(peso IS NULL, documento_contratista, nit) AS beneficiario,
    sum(if(peso IS NULL, sano, 0)) AS valor_propio, ifnull(sum(sano * peso), 0) AS valor_por_grupos,
    sum(sano * ifnull(peso, 1)) AS valor
FROM contract_rows LEFT JOIN consortium_members ON codigo_grupo = codigo_proveedor
WHERE nit_entidad IS NOT NULL AND sano > 0
GROUP BY ALL HAVING valor > 0
