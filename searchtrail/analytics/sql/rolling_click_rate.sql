WITH calendar AS (
    SELECT unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))::DATE
        AS search_date
    FROM searches
),
rates AS (
    SELECT
        search_date,
        count(*) FILTER (datetime::DATE = search_date) AS total_searches,
        count(*) FILTER (datetime::DATE = search_date AND with_clicks = 't') AS searches_with_clicks,
        count(*) FILTER (with_clicks = 't') / nullif(count(datetime), 0) AS rate_7d
    FROM calendar
    LEFT JOIN searches ON datetime::DATE BETWEEN search_date - 6 AND search_date
    GROUP BY ALL
)
SELECT *, lag(rate_7d, 7) OVER (ORDER BY search_date) AS previous_rate_7d FROM rates
