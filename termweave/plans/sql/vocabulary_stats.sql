-- uses corpus
SELECT term, sum(n) AS cf, count(*) AS df, any_value(idf) AS idf, max(n) AS max_n
FROM weights GROUP BY term
