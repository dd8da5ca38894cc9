-- The grade of a value added to an initial amount.
CASE WHEN 100 * $1 > 50 * $2 THEN 'irregular' WHEN 100 * $1 > 45 * $2 THEN 'fuerte'
    WHEN 100 * $1 > 20 * $2 THEN 'suave' ELSE 'ninguno' END
