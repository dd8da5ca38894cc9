-- A tax number of digits only, without its check digit.
CASE WHEN $1 = left($1, 9) || @check_digit($1) AND length($1) = 10 THEN left($1, 9)
    ELSE nullif(nullif($1, ''), '0') END
