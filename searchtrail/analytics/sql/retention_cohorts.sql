WITH active AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', datetime)::DATE AS week FROM {{valid_searches}})
    WHERE user_id <> ''
),
grid AS (
    SELECT
        *,
        unnest(generate_series(0, ((SELECT max(week) FROM active) - cohort_week) // 7)) AS weeks_since
    FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY ALL)
)
SELECT
    g.cohort_week, weeks_since, cohort_users, count(user_id) AS active_users,
    count(user_id) / cohort_users AS retention
FROM grid g
LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.week - a.cohort_week = 7 * weeks_since
GROUP BY g.cohort_week, weeks_since, cohort_users
