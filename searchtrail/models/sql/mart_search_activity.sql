SELECT
    search_id, datetime, user_id, username, city, country, language, browser, device_category,
    query_pipeline, number_of_results, response_time_ms, keyword, group_name,
    click_id, document_title, click_rank, click_cause, visitor_id
FROM (SELECT * EXCLUDE (visitor_id) FROM {{int_search_sessions}})
LEFT JOIN (SELECT user_id, username FROM {{int_user_profiles}}) USING (user_id)
LEFT JOIN (
    SELECT search_id, click_id, document_title, click_rank, click_cause, visitor_id
    FROM {{valid_clicks}}
) USING (search_id)
