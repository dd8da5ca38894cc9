-- Distances to the nearest source, by a breadth-first search over explicit links.
WITH RECURSIVE adjacent(a, b) AS (
    FROM contact_links
    UNION SELECT codigo_grupo, codigo_participante FROM consortium_members
    UNION SELECT codigo_participante, codigo_grupo FROM consortium_members
), reach(codigo, saltos, origen) USING KEY (codigo) AS (
    SELECT DISTINCT codigo, 0, codigo
    FROM raw_proveedores, unnest([nit, numero_doc_representante_legal]) AS people(person)
    WHERE @significant_digits(person) IN (SELECT @digits(numero_identificacion) FROM raw_sanciones)
    UNION ALL
    SELECT b, min(saltos) + 1, min(origen) FROM reach JOIN adjacent ON a = codigo
    WHERE b NOT IN (SELECT codigo FROM recurring.reach) GROUP BY b
)
FROM reach
