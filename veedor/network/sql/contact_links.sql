-- Every ordered pair of codes with a contact in common.
SELECT DISTINCT a, b FROM shared_contacts, unnest(codigos) AS one(a), unnest(codigos) AS other(b)
