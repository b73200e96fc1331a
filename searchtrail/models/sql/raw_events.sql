SELECT
    'search' AS event_type, id AS event_id, query_expression AS event_details,
    datetime, visit_id, visitor_id, user_id
FROM searches
UNION ALL
SELECT
    'click', click_id, 'Clicked: ' || coalesce(document_title, document_url),
    datetime, visit_id, visitor_id, user_id
FROM search_clicks
UNION ALL
SELECT
    'custom_event', custom_event_id, event_type || ': ' || coalesce(event_value, ''),
    datetime, visit_id, visitor_id, user_id
FROM custom_events
