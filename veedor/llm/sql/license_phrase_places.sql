-- Where the words of the base licence phrases follow each other in each document.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM split
), hits AS (
    SELECT doc_id, place, CASE
               WHEN [one, two] = ['cc', 'by'] THEN 'cc-by'
               WHEN [one, two, three] = ['general', 'public', 'license'] THEN 'gpl'
               WHEN [one, two, three] = ['all', 'rights', 'reserved'] THEN 'reserved'
           END AS found
    FROM triples WHERE found IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT found, ',' ORDER BY found), '') AS base_labels
FROM split LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
