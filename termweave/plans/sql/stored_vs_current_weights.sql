-- uses corpus
, parsed AS (
    SELECT regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 1) AS term,
           regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 2) AS file_name,
           regexp_extract(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z', 3) AS value_text,
           line
    FROM stored_postings
),
valid AS (
    SELECT term, file_name, CAST(value_text AS DOUBLE) AS value FROM parsed
    WHERE contains(line, chr(9)) AND regexp_matches(line, '(?s)\A(.*)#####(.*)\t([^\t]*)\z')
      AND term <> '' AND file_name <> ''
      AND regexp_matches(value_text, '\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z')
),
stored AS (SELECT term, file_name, sum(value) AS stored_weight FROM valid GROUP BY ALL),
cur AS (
    SELECT w.term, d.file_name, sum(w.tfidf) AS current_weight
    FROM weights w JOIN docs d USING (file_id) GROUP BY ALL
)
SELECT coalesce(s.term, c.term) AS term, coalesce(s.file_name, c.file_name) AS file_name,
       s.stored_weight, c.current_weight,
       CASE WHEN c.current_weight IS NULL THEN 'stored_only'
            WHEN s.stored_weight IS NULL THEN 'current_only' ELSE 'both' END AS status
FROM stored s FULL OUTER JOIN cur c ON s.term = c.term AND s.file_name = c.file_name
