-- uses corpus
, cc AS (SELECT c.term, c.file_id, d.collection_id, 1 + log10(c.n) AS tf FROM counts c JOIN docs d USING (file_id)),
cn AS (SELECT collection_id, count(*) AS n_docs FROM docs GROUP BY collection_id),
cdf AS (SELECT collection_id, term, count(*) AS df FROM cc GROUP BY collection_id, term)
SELECT cc.collection_id, cc.term, cc.file_id,
       cc.tf * log10(1 + CAST(cn.n_docs AS DOUBLE) / cdf.df) AS tfidf
FROM cc JOIN cdf USING (collection_id, term) JOIN cn USING (collection_id)
