WITH j AS (
    SELECT judgment_id,
           array_to_string(list_filter(string_split(lower(query), ' '), lambda x: x <> ''), ' ') AS query,
           file_id, grade, assessor, judged_at
    FROM relevance_judgments
),
g AS (SELECT * FROM j WHERE query <> '' AND grade IS NOT NULL)
SELECT query, file_id, arg_max(grade, (judged_at, judgment_id)) AS grade,
       count(*) AS n_judgments, arg_max(grade, (judged_at, judgment_id)) >= 2 AS relevant
FROM g GROUP BY query, file_id
