-- uses corpus
SELECT term, df FROM dfs
