-- uses corpus
, reqs AS (
    SELECT request_id, any_value(query) AS query FROM query_log GROUP BY request_id
),
norm AS (
    SELECT request_id,
           array_to_string(list_filter(string_split(lower(query), ' '), lambda x: x <> ''), ' ') AS nq
    FROM reqs WHERE query IS NOT NULL
),
nonempty AS (SELECT * FROM norm WHERE nq <> ''),
pieces AS (SELECT DISTINCT nq, unnest(string_split(nq, ' ')) AS term FROM nonempty),
hits AS (SELECT DISTINCT nq FROM pieces WHERE term IN (SELECT term FROM dfs))
SELECT nq AS normalized_query, count(*) AS n_requests FROM nonempty
WHERE nq NOT IN (SELECT nq FROM hits) GROUP BY nq
