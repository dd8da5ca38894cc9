-- A real day written year first, with or without a valid time.
CASE WHEN regexp_full_match($1, ' *\d{4}(-\d\d?-|/\d\d?/)\d\d?([T ]\d\d?:\d\d[-+:.Z0-9]*)? *')
    THEN try_cast(trim($1, ' ') AS TIMESTAMP)::DATE END
