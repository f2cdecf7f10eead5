-- uses corpus
SELECT c.term, c.file_id, c.n FROM counts c JOIN dfs USING (term) WHERE dfs.df = 1
