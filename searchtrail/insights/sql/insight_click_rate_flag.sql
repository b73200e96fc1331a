WITH days AS (
    SELECT datetime::DATE AS day, count(*) AS n, count(*) FILTER (with_clicks = 't') AS clicked
    FROM {{recent_searches}}
    GROUP BY ALL
)
SELECT
    day AS search_date, n AS total_searches, clicked AS searches_with_clicks,
    round_even(100 * clicked::DOUBLE / n * 100, 0) / 100 AS percentage_with_clicks,
    round_even(100 * (sum(clicked) OVER ())::DOUBLE / sum(n) OVER () * 100, 0) / 100
        AS overall_percentage_with_clicks
FROM days
