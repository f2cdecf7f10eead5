-- uses corpus
, pieces AS (
    SELECT unnest(string_split(lower('index report'), ' ')) AS term
),
q AS (SELECT term, count(*) AS qtf FROM pieces WHERE term <> '' GROUP BY term),
scores AS (
    SELECT w.file_id, d.file_name, sum(w.tfidf * q.qtf) AS score
    FROM weights w JOIN q USING (term) JOIN docs d USING (file_id)
    GROUP BY w.file_id, d.file_name
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, file_id) AS INTEGER) AS rank,
           file_id, file_name, score
    FROM scores
)
SELECT rank, file_id, file_name, score FROM ranked WHERE rank <= 10
