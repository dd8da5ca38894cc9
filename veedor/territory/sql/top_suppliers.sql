-- The five largest suppliers of the fourteen largest departments.
WITH places AS (
    SELECT departamento,
        row_number() OVER (ORDER BY ifnull(sum(amount), 0) DESC, departamento)
            AS puesto_departamento
    FROM recent_contracts GROUP BY departamento
), used AS (
    FROM recent_contracts JOIN places USING (departamento),
        unnest(['sin_tope', 'con_tope']) AS variants(variante)
    WHERE puesto_departamento <= 14 AND documento_proveedor <> 'No Definido'
        AND (variante = 'sin_tope' OR capped IS NOT NULL)
), wholes AS (
    SELECT variante, departamento, ifnull(sum(amount), 0) AS valor_total,
        count(DISTINCT documento_proveedor) AS n_proveedores
    FROM used GROUP BY ALL
), sellers AS (
    SELECT variante, departamento, puesto_departamento, documento_proveedor, proveedor_adjudicado,
        ifnull(sum(amount), 0) AS valor, count(*) AS n
    FROM used GROUP BY ALL
)
SELECT variante, departamento, puesto_departamento,
    row_number() OVER (PARTITION BY variante, departamento
        ORDER BY valor DESC, documento_proveedor, proveedor_adjudicado NULLS LAST) AS puesto,
    documento_proveedor, proveedor_adjudicado, valor, n, valor_total, n_proveedores
FROM sellers JOIN wholes USING (variante, departamento) QUALIFY puesto <= 5
