-- uses corpus
, n_lines AS (SELECT file_id, count(*) AS n_lines FROM doc_lines GROUP BY file_id),
sizes AS (SELECT file_id, sum(n) AS n_tokens, count(*) AS n_terms FROM counts GROUP BY file_id)
SELECT d.file_id, d.collection_id, d.file_name,
       coalesce(l.n_lines, 0) AS n_lines,
       CAST(coalesce(s.n_tokens, 0) AS BIGINT) AS n_tokens,
       coalesce(s.n_terms, 0) AS n_terms
FROM docs d LEFT JOIN n_lines l USING (file_id) LEFT JOIN sizes s USING (file_id)
