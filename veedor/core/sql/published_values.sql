-- Each published text with its five readings.
SELECT raw_text, count(*) AS n, @cleaned(raw_text) AS cleaned, @as_boolean(raw_text) AS as_boolean,
    @as_date(raw_text) AS as_date, @as_amount(raw_text) AS as_amount,
    @as_integer(raw_text) AS as_integer
FROM raw_contratos,
    unnest([fecha_de_firma, valor_del_contrato, dias_adicionados, es_pyme]) AS cell(raw_text)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
