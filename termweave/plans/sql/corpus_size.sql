-- uses corpus
SELECT n_docs FROM n_docs
