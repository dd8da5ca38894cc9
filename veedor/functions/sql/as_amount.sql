-- An amount with two decimal places.
try_cast(@number_text($1) AS DECIMAL(24, 2))
