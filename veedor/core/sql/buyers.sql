-- The buyer master.
WITH votes AS (
    SELECT nit_entidad, nombre_entidad AS spelling, departamento, orden, sector,
        fecha_de_firma AS used, fecha_de_firma, sano, 1 AS contract
    FROM contract_rows
    UNION ALL BY NAME
    SELECT nit_entidad, entidad AS spelling, departamento_entidad AS departamento,
        ordenentidad AS orden, fecha_de_publicacion AS used
    FROM tender_rows
), tallies AS (
    SELECT nit_entidad, trait, choice, count(*) AS uses, max(used) AS used
    FROM votes UNPIVOT (choice FOR trait IN (spelling, departamento, orden, sector))
    GROUP BY ALL
), chosen AS (
    SELECT nit_entidad,
        first(choice ORDER BY uses DESC, used DESC NULLS LAST, choice) FILTER (trait = 'spelling')
            AS nombre_canonico,
        array_agg(choice ORDER BY uses DESC, choice) FILTER (trait = 'spelling') AS nombres_vistos,
        first(choice ORDER BY uses DESC, choice) FILTER (trait = 'departamento') AS departamento,
        first(choice ORDER BY uses DESC, choice) FILTER (trait = 'orden') AS orden,
        first(choice ORDER BY uses DESC, choice) FILTER (trait = 'sector') AS sector
    FROM tallies GROUP BY ALL
)
SELECT nit_entidad, chosen.* EXCLUDE (nit_entidad), count(contract) AS n_contratos,
    count(*) - count(contract) AS n_procesos, sum(sano) AS valor_contratado_sano,
    min(fecha_de_firma) AS primer_contrato, max(fecha_de_firma) AS ultimo_contrato
FROM votes LEFT JOIN chosen USING (nit_entidad)
WHERE nit_entidad IS NOT NULL
GROUP BY ALL
