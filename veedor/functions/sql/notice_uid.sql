-- The first notice id in a URL.
regexp_extract_all($1, 'CO1\.NTC\.\d+')[1]
