-- uses corpus
, ranked AS (
    SELECT file_id, term, tfidf,
           CAST(row_number() OVER (PARTITION BY file_id ORDER BY round(tfidf, 6) DESC, term) AS INTEGER) AS rank
    FROM weights WHERE regexp_matches(term, '\p{L}')
)
SELECT file_id, rank, term, tfidf FROM ranked WHERE rank <= 10
