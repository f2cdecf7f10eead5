WITH reqs AS (
    SELECT request_id, any_value(collection_id) AS collection_id, any_value(query) AS query,
           any_value(submitted_at) AS submitted_at, any_value(received_at) AS received_at,
           any_value(client_app) AS client_app
    FROM query_log GROUP BY request_id
),
norm AS (
    SELECT *, list_filter(string_split(lower(query), ' '), lambda x: x <> '') AS pieces FROM reqs
),
clean AS (
    SELECT request_id, collection_id,
           CASE WHEN len(pieces) > 0 THEN array_to_string(pieces, ' ') END AS normalized_query,
           CAST(coalesce(len(pieces), 0) AS INTEGER) AS n_pieces,
           submitted_at, received_at, client_app, pieces
    FROM norm
)
SELECT date_trunc('hour', submitted_at) AS hour_start, count(*) AS n_requests,
       count(DISTINCT normalized_query) AS n_queries
FROM clean GROUP BY 1
