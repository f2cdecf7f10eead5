WITH lines AS (
    SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents
),
tokens AS (SELECT doc_id, lower(unnest(regexp_extract_all(line, '[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*|(?:\A[ \t\n\x0B\f\r]*)?[^\p{L}\p{Nd}_ \t\n\x0B\f\r](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\n\x0B\f\r])?(?:[ \t\n\x0B\f\r]*\z)?|\A[ \t\n\x0B\f\r]+\z'))) AS term FROM lines),
counts AS (SELECT term, doc_id, count(*) AS n FROM tokens GROUP BY term, doc_id),
n_docs AS (SELECT count(DISTINCT doc_id) AS n_docs FROM documents),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
weights AS (
    SELECT c.term, c.doc_id, (1 + log10(c.n)) * log10(1 + CAST(n_docs.n_docs AS DOUBLE) / dfs.df) AS tfidf
    FROM counts c JOIN dfs USING (term) CROSS JOIN n_docs
)
SELECT term, doc_id, tfidf FROM weights
