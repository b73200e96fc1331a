SELECT
    s.user_id, count(DISTINCT s.id) AS total_searches, count(DISTINCT c.click_id) AS total_clicks,
    min(s.datetime) AS first_activity, max(s.datetime) AS last_activity
FROM {{valid_searches}} s
LEFT JOIN {{valid_clicks}} c ON c.search_id = s.id
GROUP BY ALL
