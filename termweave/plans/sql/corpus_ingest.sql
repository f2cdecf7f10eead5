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
           string_split(regexp_replace(CASE WHEN line_offset = 0 AND starts_with(line, chr(65279))
                                            THEN substr(line, 2) ELSE line END, '\r$', ''), chr(13)) AS parts
    FROM distinct_lines
),
pieces AS (
    SELECT file_id, line_offset, unnest(parts) AS line, unnest(range(len(parts))) AS sub FROM clean_lines
),
numbered AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_offset, sub) - 1 AS line_no, line
    FROM pieces
)
SELECT d.file_id, d.collection_id, d.file_name, n.line_no, n.line
FROM docs d LEFT JOIN numbered n USING (file_id)
