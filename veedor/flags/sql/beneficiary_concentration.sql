-- Yearly concentration among beneficiaries and among suppliers.
SELECT nit_entidad, anio, sum(portion * portion) AS hhi_miembros, count(*) AS n_beneficiarios,
    (
        SELECT rf06_hhi FROM supplier_concentration plain
        WHERE plain.nit_entidad = split.nit_entidad AND plain.anio IS NOT DISTINCT FROM split.anio
    ) AS hhi_sin_desagregar
FROM (
    SELECT nit_entidad, year(mes) AS anio,
        sum(valor) / sum(sum(valor)) OVER (PARTITION BY nit_entidad, anio) AS portion
    FROM beneficiary_spend WHERE beneficiario IS NOT NULL GROUP BY nit_entidad, anio, beneficiario
) split
GROUP BY nit_entidad, anio
