SELECT
    search_id, datetime, user_id, visitor_id, city, country, language, browser,
    operating_system_with_version, device_category, origin_level1, origin_level2, query_pipeline,
    number_of_results, response_time_ms, keyword, group_name
FROM (SELECT id AS search_id, * FROM {{valid_searches}})
LEFT JOIN (SELECT search_id, keyword FROM search_keywords) USING (search_id)
LEFT JOIN (SELECT search_id, group_name FROM search_groups) USING (search_id)
