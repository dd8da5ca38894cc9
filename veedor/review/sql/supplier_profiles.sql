-- Each supplier's profile, one subquery per figure.
WITH codes AS (
    SELECT DISTINCT contratista_key AS who, codigo_proveedor FROM contract_rows
    WHERE @cleaned(codigo_proveedor) IS NOT NULL
), offers AS (
    SELECT DISTINCT who, id_procedimiento,
        EXISTS (
            FROM tender_rows t JOIN codes w ON w.codigo_proveedor = t.codigoproveedor
            WHERE adjudicado AND t.id_del_proceso = p.id_procedimiento AND w.who = c.who
        ) AS won,
        (
            SELECT count(DISTINCT r.codigo_proveedor) FROM raw_proponentes r
            WHERE r.id_procedimiento = p.id_procedimiento
        ) = 1 AS alone
    FROM raw_proponentes p JOIN codes c USING (codigo_proveedor)
)
SELECT contratista_key, nombre_canonico, n_contratos, valor_total_sano,
    (
        SELECT first(nit_entidad ORDER BY valor_sano DESC NULLS LAST, nit_entidad)
        FROM buyer_supplier_edges e WHERE e.contratista_key = s.contratista_key
    ) AS entidad_principal,
    (
        SELECT count(DISTINCT nit_entidad) FROM supplier_shares h
        WHERE rf05_flag AND h.contratista_key = s.contratista_key
    ) AS n_entidades_dominadas,
    (SELECT count(*) FROM offers WHERE who = contratista_key) AS n_ofertas,
    (SELECT count(*) FROM offers WHERE who = contratista_key AND won) AS n_ganadas,
    (SELECT count(*) FROM offers WHERE who = contratista_key AND won AND alone) AS n_sin_rival,
    (
        SELECT count(DISTINCT codigo_grupo)
        FROM consortium_members JOIN codes ON codigo_participante = codigo_proveedor
        WHERE who = contratista_key
    ) AS n_grupos,
    (
        SELECT count(*) FROM contract_rows c SEMI JOIN (
            FROM sanctioned_parties WHERE vigente AND rol IN ('contratista', 'representante')
        ) USING (id_contrato, fecha_de_firma)
        WHERE c.contratista_key = s.contratista_key
    ) AS n_con_sancion
FROM suppliers s
