-- Only the digits.
regexp_replace($1, '\D', '', 'g')
