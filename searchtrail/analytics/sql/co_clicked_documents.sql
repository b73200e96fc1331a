WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY document_url) AS visits
    FROM (SELECT DISTINCT visit_id, document_url FROM search_clicks)
    WHERE visit_id <> '' AND document_url <> ''
),
pairs AS (
    SELECT
        a.document_url, b.document_url AS related_url, count(*) AS shared_visits,
        count(*) / (min(a.visits) + min(b.visits) - count(*)) AS jaccard
    FROM members a
    JOIN members b ON a.visit_id = b.visit_id AND a.document_url <> b.document_url
    GROUP BY ALL
)
SELECT
    document_url,
    row_number() OVER (PARTITION BY document_url ORDER BY shared_visits DESC, related_url) AS place,
    related_url, shared_visits, jaccard
FROM pairs
WHERE shared_visits >= 2
QUALIFY place <= 5
