SELECT file_id, count(*) AS n_rows, count(DISTINCT line_offset) AS n_lines,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at
FROM corpus_lines WHERE file_id NOT IN (SELECT file_id FROM corpus_files)
GROUP BY file_id
