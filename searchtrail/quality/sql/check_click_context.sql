WITH earliest AS (
    SELECT DISTINCT ON (id) *
    FROM {{valid_searches}}
    ORDER BY datetime, visit_id NULLS FIRST, visitor_id NULLS FIRST, user_id NULLS FIRST
)
SELECT
    s.datetime::DATE AS search_date,
    count(*) AS clicks,
    count(*) FILTER (c.datetime < s.datetime) AS before_search,
    count(*) FILTER (c.datetime::DATE <> s.datetime::DATE) AS other_date,
    count(*) FILTER (c.visit_id <> s.visit_id) AS other_visit,
    count(*) FILTER (c.visitor_id <> s.visitor_id) AS other_visitor,
    count(*) FILTER (c.user_id <> s.user_id) AS other_user
FROM {{valid_clicks}} c
JOIN earliest s ON s.id = c.search_id
GROUP BY ALL
