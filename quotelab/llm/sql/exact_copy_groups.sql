WITH hashed AS (
    SELECT doc_id, coalesce(length(text), 0) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER copies = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
