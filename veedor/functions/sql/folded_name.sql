-- A name in A-Z and 0-9.
regexp_replace(upper(strip_accents($1)), '[^A-Z0-9]', '', 'g')
