-- uses corpus
, pieces AS (
    SELECT unnest(string_split(lower('index report'), ' ')) AS term
),
q AS (SELECT term, CAST(count(*) AS INTEGER) AS qtf FROM pieces WHERE term <> '' GROUP BY term)
SELECT w.term, w.file_id, w.tfidf, q.qtf FROM weights w JOIN q USING (term)
