WITH dl AS (SELECT DISTINCT file_id, line_offset, line FROM corpus_lines),
per AS (
    SELECT file_id, count(*) AS n_lines,
           sum(CASE WHEN contains(line, chr(65533)) THEN 1 ELSE 0 END) AS n_bad_lines,
           sum(CASE WHEN contains(line, chr(13)) THEN 1 ELSE 0 END) AS n_cr_lines,
           bool_or(line_offset = 0 AND starts_with(line, chr(65279))) AS has_bom,
           sum(octet_length(encode(line)) + 1) AS n_bytes
    FROM dl GROUP BY file_id
),
rows_ AS (SELECT file_id, count(*) AS n_rows FROM corpus_lines GROUP BY file_id)
SELECT f.file_id,
       CASE WHEN starts_with(f.file_name, '_') OR starts_with(f.file_name, '.') THEN 'hidden'
            WHEN c.root_dir IS NULL OR f.path <> c.root_dir || '/' || f.file_name THEN 'subdirectory'
            ELSE 'document' END AS status,
       coalesce(p.n_lines, 0) AS n_lines,
       coalesce(r.n_rows, 0) - coalesce(p.n_lines, 0) AS n_repeated_rows,
       CAST(coalesce(p.n_bad_lines, 0) AS BIGINT) AS n_bad_lines,
       CAST(coalesce(p.n_cr_lines, 0) AS BIGINT) AS n_cr_lines,
       coalesce(p.has_bom, false) AS has_bom,
       CASE WHEN f.size_bytes IS NOT NULL THEN f.size_bytes = coalesce(p.n_bytes, 0) END AS size_ok
FROM corpus_files f LEFT JOIN collections c USING (collection_id)
LEFT JOIN per p USING (file_id) LEFT JOIN rows_ r USING (file_id)
