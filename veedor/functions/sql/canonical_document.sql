-- The canonical form of a document, given its type first.
CASE WHEN $1 ILIKE '%nit%' THEN @canonical_nit($2)
    WHEN regexp_full_match($2, '[-.,\s]*\d[-.,\s\d]*') AND @cleaned($2) IS NOT NULL THEN @digits($2)
    ELSE @cleaned($2) END
