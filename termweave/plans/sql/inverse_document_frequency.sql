-- uses corpus
SELECT DISTINCT term, df, idf FROM weights
