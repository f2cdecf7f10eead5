-- uses corpus
, ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df FROM dfs
)
SELECT rank, term, df FROM ranked WHERE rank <= 100
