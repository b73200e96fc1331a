WITH pointers (table_name, search_id) AS (
    SELECT 'search_clicks', search_id FROM search_clicks
    UNION ALL SELECT 'search_keywords', search_id FROM search_keywords
    UNION ALL SELECT 'search_groups', search_id FROM search_groups
    UNION ALL SELECT 'custom_events', last_search_id FROM custom_events
),
judged AS (
    SELECT *, search_id IS NOT NULL AND NOT EXISTS (FROM searches WHERE id = search_id) AS orphan
    FROM pointers
),
tables (table_name) AS (
    VALUES ('search_clicks'), ('search_keywords'), ('search_groups'), ('custom_events')
)
SELECT
    table_name,
    count(orphan) AS row_count,
    count(orphan) FILTER (search_id IS NULL) AS null_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT search_id) FILTER (orphan) AS orphan_keys
FROM tables
LEFT JOIN judged USING (table_name)
GROUP BY ALL
