-- uses corpus
, given AS (SELECT min(file_id) AS file_id FROM weights),
heavy AS (
    SELECT term FROM (
        SELECT w.term, row_number() OVER (ORDER BY w.tfidf DESC, w.term) AS r
        FROM weights w JOIN given g USING (file_id)
    ) WHERE r <= 10
),
scores AS (
    SELECT w.file_id, sum(w.tfidf) AS score FROM weights w JOIN heavy USING (term)
    WHERE w.file_id <> (SELECT file_id FROM given) GROUP BY w.file_id
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, file_id) AS INTEGER) AS rank, file_id, score
    FROM scores WHERE score > 0
)
SELECT rank, file_id, score FROM ranked WHERE rank <= 10
