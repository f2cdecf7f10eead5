-- uses corpus
, judged AS (
    SELECT judgment_id, file_id, grade, judged_at,
           array_to_string(list_filter(string_split(lower(query), ' '), lambda x: x <> ''), ' ') AS query
    FROM relevance_judgments
),
grades AS (
    SELECT query, file_id, arg_max(grade, (judged_at, judgment_id)) AS grade
    FROM judged WHERE query <> '' AND grade IS NOT NULL GROUP BY query, file_id
),
pieces AS (SELECT query, unnest(string_split(query, ' ')) AS term FROM (SELECT DISTINCT query FROM grades)),
norms AS (SELECT file_id, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY file_id),
scores AS (SELECT query, file_id, sum(tfidf) AS score FROM pieces JOIN weights USING (term) GROUP BY query, file_id),
ranked AS (
    SELECT query, file_id,
           row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, file_id) AS plain,
           row_number() OVER (PARTITION BY query ORDER BY round(score / norm, 6) DESC, file_id) AS normalized
    FROM scores JOIN norms USING (file_id)
),
gains AS (
    SELECT query,
           sum(CASE WHEN plain <= 10 THEN (2 ** coalesce(grade, 0) - 1) / log2(plain + 1) END) AS plain,
           sum(CASE WHEN normalized <= 10 THEN (2 ** coalesce(grade, 0) - 1) / log2(normalized + 1) END) AS normalized,
           count(*) FILTER (plain <= 10 AND normalized <= 10) AS n_common
    FROM ranked LEFT JOIN grades USING (query, file_id) GROUP BY query
),
ideal AS (
    SELECT query, sum((2 ** grade - 1) / log2(pos + 1)) AS best
    FROM (SELECT query, grade, row_number() OVER (PARTITION BY query ORDER BY grade DESC) AS pos FROM grades)
    WHERE pos <= 10 GROUP BY query
)
SELECT query,
       CASE WHEN best > 0 THEN coalesce(plain, 0) / best END AS ndcg_plain,
       CASE WHEN best > 0 THEN coalesce(normalized, 0) / best END AS ndcg_normalized,
       CAST(coalesce(n_common, 0) AS INTEGER) AS n_common
FROM ideal LEFT JOIN gains USING (query)
