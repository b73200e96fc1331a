SELECT
    s.datetime::DATE AS date,
    count(DISTINCT s.user_id) AS daily_active_users, count(DISTINCT s.id) AS total_searches,
    count(DISTINCT c.click_id) AS total_clicks, count(DISTINCT c.visitor_id) AS unique_visitors
FROM {{valid_searches}} s
LEFT JOIN {{valid_clicks}} c ON c.search_id = s.id
GROUP BY ALL
