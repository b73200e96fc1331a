WITH texts (table_name, column_name, text) AS (
    SELECT 'searches', 'custom_datas', custom_datas FROM searches
    UNION ALL SELECT 'searches', 'search_custom_data', search_custom_data FROM searches
    UNION ALL SELECT 'search_clicks', 'custom_datas', custom_datas FROM search_clicks
    UNION ALL SELECT 'search_clicks', 'click_custom_data', click_custom_data FROM search_clicks
    UNION ALL SELECT 'custom_events', 'custom_datas', custom_datas FROM custom_events
    UNION ALL
    SELECT 'custom_events', 'custom_event_custom_data', custom_event_custom_data FROM custom_events
),
parsed AS (SELECT *, CASE WHEN json_valid(text) THEN text ELSE '0' END::JSON AS tree FROM texts),
entries AS (
    SELECT
        table_name, column_name, member_name,
        CASE json_type(tree, '/' || replace(replace(member_name, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS value_type
    FROM (SELECT *, unnest(json_keys(tree)) AS member_name FROM parsed)
    UNION ALL
    SELECT
        table_name, column_name, NULL,
        CASE
            WHEN text IS NULL THEN 'no_text'
            WHEN json_type(tree) = 'OBJECT' THEN 'no_members'
            ELSE 'no_object'
        END
    FROM parsed
    WHERE len(json_keys(tree)) = 0
)
SELECT *, count(*) AS row_count FROM entries GROUP BY ALL
