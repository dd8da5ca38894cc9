-- Rows that meet each quality check.
WITH contract_checks AS (
    SELECT length(@digits(nit_entidad)) > 9 AS nit_over_9_digits,
        NOT regexp_full_match(nit_entidad, '\d+') AS nit_non_numeric,
        NOT regexp_full_match(documento_proveedor, '\d+') AS doc_non_numeric,
        ifnull(documento_proveedor, '0') IN ('No Definido', 'No Aplica', '0') AS doc_placeholder,
        fecha_de_firma IS NOT NULL AND @as_date(fecha_de_firma) IS NULL AS firma_unparseable,
        @as_date(fecha_de_inicio_del_contrato) NOT BETWEEN '1990-01-01' AND '2046-01-01'
            AS inicio_out_of_range,
        amount IS NULL AS valor_unparseable, amount = 0 AS valor_zero, amount < 0 AS valor_negative,
        amount > 1000000000000 AS valor_over_1e12,
        @notice_uid(urlproceso) IS NOT NULL AS contratos_notice_uid,
        starts_with(id_contrato, 'CO1.PCCNTR.') AS id_contrato_format,
        starts_with(proceso_de_compra, 'CO1.BDOS.') AS proceso_format
    FROM (
        SELECT *, try_cast(@number_text(valor_del_contrato) AS DECIMAL(38, 2)) AS amount
        FROM raw_contratos
    )
)
SELECT check_name, count(*) FILTER (met) AS n, count(*) AS total,
    floor(10000 * n / total + 0.5) / 100 AS pct
FROM (
    FROM contract_checks UNPIVOT INCLUDE NULLS (met FOR check_name IN (COLUMNS(*)))
    UNION ALL SELECT 'procesos_notice_uid', @notice_uid(urlproceso) IS NOT NULL FROM raw_procesos
)
GROUP BY check_name
