-- One row per tender and bidder code.
SELECT DISTINCT id_procedimiento, codigo_proveedor FROM raw_proponentes
