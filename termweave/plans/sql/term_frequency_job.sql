-- uses corpus
SELECT t.term, t.file_id, d.file_name, t.tf FROM tf t JOIN docs d USING (file_id)
