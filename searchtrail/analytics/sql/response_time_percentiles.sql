WITH groups AS (
    SELECT
        datetime::DATE AS search_date, query_pipeline, count(*) AS searches,
        list(response_time_ms ORDER BY response_time_ms) AS times,
        count(*) FILTER (response_time_ms > 1000) AS slow_searches
    FROM {{valid_searches}}
    WHERE response_time_ms >= 0
    GROUP BY ALL
)
SELECT
    search_date, query_pipeline, searches,
    times[(50 * searches + 99) // 100] AS p50_ms,
    times[(95 * searches + 99) // 100] AS p95_ms,
    times[(99 * searches + 99) // 100] AS p99_ms,
    slow_searches
FROM groups
