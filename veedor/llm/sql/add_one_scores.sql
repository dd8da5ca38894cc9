-- Each document's log10 probability under the add-one unigram model of those not held out.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents
), folds AS (
    -- The CRC-32 of the id's digits, one bit at a time.
    SELECT doc_id, xor(list_reduce(
               list_prepend(4294967295, flatten(list_transform(string_split(doc_id::VARCHAR, ''),
                   lambda digit: list_transform(range(8), lambda i: (ascii(digit) >> i) & 1)))),
               lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384)
           ), 4294967295) % 7 = 2 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY 1
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
