WITH active AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, datetime::DATE AS day FROM {{valid_searches}})
    WHERE user_id <> ''
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM active
)
SELECT
    date,
    count(*) FILTER (day = date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(*) FILTER (first_day = date) AS new_users,
    users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar
LEFT JOIN active ON day BETWEEN date - 27 AND date
GROUP BY date
