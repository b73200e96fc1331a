WITH all_rows (table_name, search_id, label, user_id, datetime) AS (
    SELECT 'searches', id, NULL::VARCHAR, user_id, datetime FROM searches
    UNION ALL SELECT 'search_clicks', search_id, click_id, user_id, datetime FROM search_clicks
    UNION ALL SELECT 'search_keywords', search_id, keyword, NULL, datetime FROM search_keywords
    UNION ALL SELECT 'search_groups', search_id, group_name, NULL, datetime FROM search_groups
    UNION ALL
    SELECT 'custom_events', last_search_id, custom_event_id, user_id, datetime FROM custom_events
), dormant AS (
    SELECT user_id FROM all_rows WHERE user_id <> '' GROUP BY user_id
    HAVING coalesce(max(datetime), '-infinity')
        <= (SELECT max(datetime) - INTERVAL 28 DAY FROM searches)
), their_searches AS (
    SELECT id FROM searches SEMI JOIN dormant USING (user_id)
)
SELECT * FROM all_rows
WHERE IF(user_id <> '', user_id IN (FROM dormant),
    table_name <> 'searches' AND search_id IN (FROM their_searches)) IS NOT TRUE
