WITH src AS (
    SELECT DISTINCT conv_id, turn, role, text AS body FROM conversations
),
lines AS (
    SELECT conv_id, unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM src WHERE body IS NOT NULL
),
tokens AS (SELECT conv_id, lower(unnest(regexp_extract_all(line, '[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*|(?:\A[ \t\n\x0B\f\r]*)?[^\p{L}\p{Nd}_ \t\n\x0B\f\r](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\n\x0B\f\r])?(?:[ \t\n\x0B\f\r]*\z)?|\A[ \t\n\x0B\f\r]+\z'))) AS term FROM lines),
counts AS (SELECT term, conv_id, count(*) AS n FROM tokens GROUP BY term, conv_id),
n_docs AS (SELECT count(DISTINCT conv_id) AS n_docs FROM src),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term)
SELECT c.term, c.conv_id, (1 + log10(c.n)) * log10(1 + CAST(n_docs.n_docs AS DOUBLE) / dfs.df) AS tfidf
FROM counts c JOIN dfs USING (term) CROSS JOIN n_docs
