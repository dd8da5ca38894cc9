-- Contracts per department and procedure type.
SELECT departamento, modalidad_de_contratacion AS modalidad, count(*) AS n, sum(amount) AS valor
FROM recent_contracts GROUP BY ALL
