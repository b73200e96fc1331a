SELECT
    *,
    CASE
        WHEN custom_datas IS NULL THEN NULL
        WHEN NOT json_valid(custom_datas) THEN ''
        WHEN json_type(custom_datas, '$.c_impressions') = 'VARCHAR'
            THEN json_extract_string(custom_datas, '$.c_impressions')
        ELSE ''
    END AS c_impressions,
    CASE
        WHEN custom_event_custom_data IS NULL THEN NULL
        WHEN NOT json_valid(custom_event_custom_data) THEN ''
        WHEN json_type(custom_event_custom_data, '$.c_query') = 'VARCHAR'
            THEN json_extract_string(custom_event_custom_data, '$.c_query')
        ELSE ''
    END AS c_query
FROM custom_events
WHERE custom_event_id IS NOT NULL AND datetime IS NOT NULL
