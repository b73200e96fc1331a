WITH times (table_name, datetime) AS (
    SELECT 'searches', datetime FROM searches
    UNION ALL SELECT 'search_clicks', datetime FROM search_clicks
    UNION ALL SELECT 'search_keywords', datetime FROM search_keywords
    UNION ALL SELECT 'search_groups', datetime FROM search_groups
    UNION ALL SELECT 'custom_events', datetime FROM custom_events
),
tables (table_name) AS (
    VALUES
        ('searches'), ('search_clicks'), ('search_keywords'), ('search_groups'), ('custom_events')
),
spans AS (
    SELECT
        tables.table_name,
        count(times.table_name) AS row_count,
        min(datetime) AS first_time,
        max(datetime) AS last_time,
        max(datetime)::DATE - min(datetime)::DATE + 1 - count(DISTINCT datetime::DATE)
            AS missing_days
    FROM tables
    LEFT JOIN times ON tables.table_name = times.table_name
    GROUP BY ALL
),
lagging AS (
    SELECT *, epoch_ms(max(last_time) OVER ()) - epoch_ms(last_time) AS lag_ms FROM spans
)
SELECT *, coalesce(lag_ms > 24 * 3600 * 1000, true) AS is_stale FROM lagging
