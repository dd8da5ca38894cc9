-- Raw contracts from 2022 on.
SELECT * REPLACE (ifnull(nullif(departamento, ''), 'SIN_DEPTO') AS departamento),
    @as_amount(valor_del_contrato) AS amount, if(amount < 500000000000, amount, NULL) AS capped,
    @direct(modalidad_de_contratacion) AS direct
FROM raw_contratos WHERE @as_date(fecha_de_firma) >= '2022-01-01'
