-- uses corpus
, pieces AS (
    SELECT unnest(string_split(lower('rep* ind*'), ' ')) AS piece
),
patterns AS (
    SELECT '^' || replace(regexp_replace(piece, '([^a-z0-9*])', '\\\1', 'g'), '*', '.*') || '$' AS pattern
    FROM pieces WHERE piece <> ''
)
SELECT w.file_id, d.file_name, count(DISTINCT w.term) AS n_terms, sum(w.tfidf) AS score
FROM weights w JOIN patterns p ON regexp_matches(w.term, p.pattern, 's') JOIN docs d USING (file_id)
GROUP BY w.file_id, d.file_name
