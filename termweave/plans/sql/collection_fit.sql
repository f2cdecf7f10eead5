-- uses corpus
, norms AS (SELECT file_id, sqrt(sum(tfidf * tfidf)) AS norm FROM weights GROUP BY file_id),
unit AS (
    SELECT w.file_id, d.collection_id, w.term, w.tfidf / n.norm AS w
    FROM weights w JOIN norms n USING (file_id) JOIN docs d USING (file_id)
),
members AS (SELECT DISTINCT file_id, collection_id FROM unit),
-- The sum of each collection's other documents, made anew for every document.
others AS (
    SELECT m.file_id, u.collection_id, u.term, sum(u.w) AS s
    FROM members m JOIN unit u ON u.file_id <> m.file_id
    GROUP BY ALL
),
lengths AS (SELECT file_id, collection_id, sqrt(sum(s * s)) AS len FROM others GROUP BY ALL),
dots AS (
    SELECT o.file_id, o.collection_id, sum(o.s * u.w) AS dot
    FROM others o JOIN unit u ON u.file_id = o.file_id AND u.term = o.term GROUP BY ALL
),
fits AS (
    SELECT m.file_id, m.collection_id AS own, c.collection_id, coalesce(d.dot / l.len, 0) AS fit
    FROM members m CROSS JOIN collections c
    LEFT JOIN dots d ON d.file_id = m.file_id AND d.collection_id = c.collection_id
    LEFT JOIN lengths l ON l.file_id = m.file_id AND l.collection_id = c.collection_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY round(fit, 6) DESC, collection_id <> own, collection_id) AS pos,
           max(CASE WHEN collection_id = own THEN fit END) OVER (PARTITION BY file_id) AS own_fit
    FROM fits
)
SELECT file_id, own AS collection_id, own_fit, collection_id AS best_collection_id, fit AS best_fit FROM ranked WHERE pos = 1
