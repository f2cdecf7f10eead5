WITH docs AS (
    SELECT f.file_id, f.collection_id, f.file_name
    FROM corpus_files f JOIN collections c ON f.collection_id = c.collection_id
    WHERE NOT (starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'))
      AND f.path = c.root_dir || '/' || f.file_name
),
distinct_lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM corpus_lines
    WHERE file_id IN (SELECT file_id FROM docs)
),
clean_lines AS (
    SELECT file_id, line_offset,
           regexp_replace(CASE WHEN line_offset = 0 AND starts_with(line, chr(65279))
                               THEN substr(line, 2) ELSE line END, '\r$', '') AS line
    FROM distinct_lines
),
doc_lines AS (
    SELECT file_id, unnest(string_split(line, chr(13))) AS line FROM clean_lines
),
tokens AS (
    SELECT file_id, lower(unnest(regexp_extract_all(line, '[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*|(?:\A[ \t\n\x0B\f\r]*)?[^\p{L}\p{Nd}_ \t\n\x0B\f\r](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\n\x0B\f\r])?(?:[ \t\n\x0B\f\r]*\z)?|\A[ \t\n\x0B\f\r]+\z'))) AS term FROM doc_lines
),
counts AS (SELECT term, file_id, count(*) AS n FROM tokens GROUP BY term, file_id),
n_docs AS (SELECT count(*) AS n_docs FROM docs),
tf AS (SELECT term, file_id, n, 1 + log10(n) AS tf FROM counts),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
weights AS (
    SELECT tf.term, tf.file_id, tf.n, tf.tf, dfs.df,
           log10(1 + CAST(n_docs.n_docs AS DOUBLE) / dfs.df) AS idf,
           tf.tf * log10(1 + CAST(n_docs.n_docs AS DOUBLE) / dfs.df) AS tfidf
    FROM tf JOIN dfs USING (term) CROSS JOIN n_docs
)
