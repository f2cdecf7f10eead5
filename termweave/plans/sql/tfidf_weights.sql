-- uses corpus
SELECT term, file_id, n, tf, df, idf, tfidf FROM weights
