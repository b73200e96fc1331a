WITH asked AS (SELECT * FROM {{marked_searches}} WHERE query IS NOT NULL),
favourites AS (
    SELECT query, document_url AS top_document
    FROM asked
    JOIN (SELECT search_id AS id, document_url FROM search_clicks) USING (id)
    WHERE document_url IS NOT NULL
    GROUP BY query, document_url
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY count(DISTINCT id) DESC, document_url) = 1
)
SELECT
    query,
    count(DISTINCT id) AS searches,
    count(DISTINCT nullif(visitor_id, '')) AS visitors,
    count(DISTINCT id) FILTER (number_of_results = 0) AS zero_result_searches,
    count(DISTINCT id) FILTER (clicked) AS clicked_searches,
    count(DISTINCT id) FILTER (clicked) / count(DISTINCT id) AS click_rate,
    top_document
FROM asked
LEFT JOIN favourites USING (query)
GROUP BY ALL
