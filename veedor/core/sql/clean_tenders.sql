-- The clean tenders table.
SELECT t.*, nombre_canonico AS nombre_entidad_canonico
FROM tender_rows t LEFT JOIN buyers USING (nit_entidad)
