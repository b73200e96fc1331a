WITH picks AS (
    SELECT DISTINCT lower(trim(query_expression, ' ')) AS query, document_url
    FROM searches
    JOIN search_clicks ON search_id = id
    WHERE query <> '' AND document_url IS NOT NULL
),
members AS (SELECT *, count(*) OVER (PARTITION BY query) AS size FROM picks QUALIFY size >= 3)
SELECT
    a.query AS query_a, b.query AS query_b, count(*) AS shared_documents,
    count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
FROM members a
JOIN members b ON a.document_url = b.document_url AND a.query < b.query
GROUP BY ALL
HAVING jaccard >= 0.5
