-- uses corpus
SELECT c.term, c.file_id, d.file_name, c.n FROM counts c JOIN docs d USING (file_id)
