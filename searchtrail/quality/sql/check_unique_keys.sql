WITH versions (table_name, key_1, key_2, copies) AS (
    SELECT 'searches', id, NULL, n
    FROM (SELECT *, count(*) AS n FROM searches GROUP BY ALL)
    UNION ALL
    SELECT 'search_clicks', click_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM search_clicks GROUP BY ALL)
    UNION ALL
    SELECT 'custom_events', custom_event_id, NULL, n
    FROM (SELECT *, count(*) AS n FROM custom_events GROUP BY ALL)
    UNION ALL
    SELECT 'search_keywords', search_id, keyword, n
    FROM (SELECT *, count(*) AS n FROM search_keywords WHERE keyword IS NOT NULL GROUP BY ALL)
    UNION ALL
    SELECT 'search_groups', search_id, group_name, n
    FROM (SELECT *, count(*) AS n FROM search_groups WHERE group_name IS NOT NULL GROUP BY ALL)
)
SELECT table_name, key_1, key_2, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM versions
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING sum(copies) > 1
