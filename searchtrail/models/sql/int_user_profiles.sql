SELECT
    user_id, min(username) AS username, min(country) AS country,
    count(DISTINCT visitor_id) AS unique_visitors, count(*) AS total_searches,
    sum(number_of_results)::BIGINT AS total_results_shown
FROM {{valid_searches}}
WHERE user_id IS NOT NULL
GROUP BY user_id
