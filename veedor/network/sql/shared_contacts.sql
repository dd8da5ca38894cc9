-- Contacts of several suppliers.
WITH contacts AS (
    SELECT codigo, @significant_digits(numero_doc_representante_legal) AS representante,
        @significant_digits(telefono) AS telefono,
        CASE WHEN correo LIKE '%@%' THEN lower(trim(correo, ' ')) END AS correo
    FROM raw_proveedores
)
SELECT tipo, valor, count(DISTINCT codigo) AS n_proveedores,
    array_agg(DISTINCT codigo ORDER BY codigo) AS codigos
FROM contacts UNPIVOT (valor FOR tipo IN (representante, telefono, correo))
GROUP BY ALL HAVING n_proveedores > 1
