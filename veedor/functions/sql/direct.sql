-- Whether a procedure type is direct.
$1 IN ('Contratación directa', 'Contratación Directa (con ofertas)')
