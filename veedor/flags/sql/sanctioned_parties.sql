-- People on a contract, joined to each of their earlier sanctions.
WITH people AS (
    SELECT id_contrato, @as_date(fecha_de_firma) AS fecha_de_firma,
        if(tipodocproveedor = 'Cédula de Ciudadanía', documento_proveedor, NULL) AS contratista,
        identificaci_n_representante_legal AS representante,
        n_mero_de_documento_supervisor AS supervisor,
        n_mero_de_documento_ordenador_del_gasto AS ordenador
    FROM raw_contratos
), penalties AS (
    SELECT numero_siri, @significant_digits(numero_identificacion) AS documento,
        CASE WHEN regexp_full_match(fecha_efectos_juridicos, ' *\d\d/\d\d/\d{4} *')
            THEN try_strptime(trim(fecha_efectos_juridicos), '%d/%m/%Y')::DATE END AS starts,
        (starts + to_months(
            12 * ifnull(@as_integer(duracion_anos), 0) + ifnull(@as_integer(duracion_mes), 0)
        ))::DATE + ifnull(@as_integer(duracion_dias), 0) AS ends
    FROM raw_sanciones
)
SELECT id_contrato, fecha_de_firma, rol, documento, count(DISTINCT numero_siri) AS n_sanciones,
    max(ends) AS ultimo_fin, bool_or(fecha_de_firma <= ends) AS vigente
FROM people UNPIVOT (written FOR rol IN (contratista, representante, supervisor, ordenador))
JOIN penalties ON documento = @digits(written) AND starts < fecha_de_firma
GROUP BY ALL
