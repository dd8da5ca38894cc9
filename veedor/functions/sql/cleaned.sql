-- The text without outer spaces, null for a placeholder.
CASE WHEN trim($1, ' ') NOT IN ('', '0', 'No Definido', 'No Aplica') THEN trim($1, ' ') END
