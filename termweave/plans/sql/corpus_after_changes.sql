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
, ev AS (
    SELECT DISTINCT change_id, file_id, collection_id, file_name, lower(trim(change_kind)) AS kind, changed_at, new_text
    FROM file_changes
),
valid AS (SELECT * FROM ev WHERE kind IN ('add', 'modify', 'delete')),
last AS (
    SELECT file_id, arg_max(struct_pack(kind := kind, change_id := change_id, collection_id := collection_id,
                                        file_name := file_name, new_text := new_text),
                            struct_pack(a := changed_at, b := change_id)) AS e
    FROM valid GROUP BY file_id
),
texts AS (
    SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS text FROM numbered GROUP BY file_id
),
untouched AS (
    SELECT d.file_id, d.collection_id, d.file_name, CAST(NULL AS BIGINT) AS last_change_id, coalesce(t.text, '') AS text
    FROM docs d LEFT JOIN texts t USING (file_id)
    WHERE d.file_id NOT IN (SELECT file_id FROM last)
),
written AS (
    SELECT file_id, e.collection_id, e.file_name, e.change_id AS last_change_id,
           coalesce(replace(e.new_text, chr(13) || chr(10), chr(10)), '') AS text
    FROM last WHERE e.kind <> 'delete'
)
SELECT * FROM untouched UNION ALL SELECT * FROM written
