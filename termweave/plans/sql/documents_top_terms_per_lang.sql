WITH lines AS (
    SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents WHERE text IS NOT NULL
),
tokens AS (SELECT DISTINCT doc_id, lower(unnest(regexp_extract_all(line, '[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*|(?:\A[ \t\n\x0B\f\r]*)?[^\p{L}\p{Nd}_ \t\n\x0B\f\r](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\n\x0B\f\r])?(?:[ \t\n\x0B\f\r]*\z)?|\A[ \t\n\x0B\f\r]+\z'))) AS term FROM lines),
dfs AS (
    SELECT d.lang, t.term, count(*) AS df FROM tokens t JOIN documents d USING (doc_id) GROUP BY d.lang, t.term
),
ranked AS (
    SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY df DESC, term) AS INTEGER) AS rank, term, df FROM dfs
)
SELECT lang, rank, term, df FROM ranked WHERE rank <= 20
