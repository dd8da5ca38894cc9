-- A number rounded to a whole.
try_cast(try_cast(@number_text($1) AS DECIMAL(24, 0)) AS INTEGER)
