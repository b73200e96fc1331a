WITH users AS (
    SELECT user_id, count(DISTINCT id) AS total_searches
    FROM searches
    WHERE user_id <> ''
    GROUP BY user_id
    HAVING bool_or(
        id IN (SELECT search_id FROM search_clicks WHERE starts_with(source_name, 'Confluence'))
    )
)
SELECT *, dense_rank() OVER (ORDER BY total_searches DESC) AS rnk FROM users QUALIFY rnk <= 10
