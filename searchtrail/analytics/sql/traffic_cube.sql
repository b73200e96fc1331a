SELECT
    grouping(week_start, country, device_category)::BIGINT AS rolled_up,
    week_start, country, device_category,
    count(DISTINCT id) AS searches,
    count(DISTINCT id) FILTER (clicked) AS clicked_searches,
    count(DISTINCT nullif(user_id, '')) AS users
FROM (SELECT *, date_trunc('week', datetime)::DATE AS week_start FROM {{marked_searches}})
GROUP BY CUBE (week_start, country, device_category)
HAVING count(*) > 0
