-- Texts are equal apart from ASCII white space; the longest original stays, and of those the smallest id.
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY key ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY key) AS group_size, keep_id = doc_id AS kept, sha256(key) AS text_sha256
FROM keyed
