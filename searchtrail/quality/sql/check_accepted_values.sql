WITH flags AS (
    SELECT
        'searches' AS table_name,
        is_internal, anonymous, mobile, search_is_contextual, with_results, with_clicks
    FROM searches
    UNION ALL BY NAME
    SELECT 'search_clicks' AS table_name, is_internal, anonymous, mobile FROM search_clicks
    UNION ALL BY NAME
    SELECT 'custom_events' AS table_name, is_internal, anonymous, mobile FROM custom_events
)
SELECT table_name, column_name, value, count(*) AS row_count
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value)
WHERE value NOT IN ('t', 'f')
GROUP BY ALL
