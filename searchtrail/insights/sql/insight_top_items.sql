WITH items AS (
    SELECT
        document_url, document_title, source_name, count(*) AS total_clicks,
        round_even(sum(click_rank)::DOUBLE / count(*) * 100, 0) / 100 AS average_click_rank
    FROM search_clicks
    WHERE document_url IS NOT NULL AND click_rank IS NOT NULL
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (ORDER BY total_clicks DESC) AS rnk FROM items QUALIFY rnk <= 10
