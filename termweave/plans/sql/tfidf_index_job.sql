-- uses corpus
SELECT w.term, w.file_id, d.file_name, w.tfidf FROM weights w JOIN docs d USING (file_id)
