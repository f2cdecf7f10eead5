-- uses corpus
, sizes AS (SELECT file_id, sum(n) AS n_tokens FROM counts GROUP BY file_id),
per_doc AS (
    SELECT d.collection_id, count(*) AS n_docs,
           sum(CASE WHEN coalesce(s.n_tokens, 0) = 0 THEN 1 ELSE 0 END) AS n_empty_docs,
           sum(coalesce(s.n_tokens, 0)) AS n_tokens
    FROM docs d LEFT JOIN sizes s USING (file_id) GROUP BY d.collection_id
),
terms AS (
    SELECT d.collection_id, count(DISTINCT c.term) AS n_terms
    FROM counts c JOIN docs d USING (file_id) GROUP BY d.collection_id
)
SELECT c.collection_id,
       coalesce(p.n_docs, 0) AS n_docs,
       CAST(coalesce(p.n_empty_docs, 0) AS BIGINT) AS n_empty_docs,
       CAST(coalesce(p.n_tokens, 0) AS BIGINT) AS n_tokens,
       coalesce(t.n_terms, 0) AS n_terms
FROM collections c LEFT JOIN per_doc p USING (collection_id) LEFT JOIN terms t USING (collection_id)
