-- uses corpus
, per_doc AS (SELECT file_id, count(*) AS n_terms, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY file_id)
SELECT d.file_id, coalesce(p.n_terms, 0) AS n_terms, coalesce(p.norm, 0.0) AS norm
FROM docs d LEFT JOIN per_doc p USING (file_id)
