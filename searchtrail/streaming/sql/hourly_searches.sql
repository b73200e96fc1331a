SELECT
    date_trunc('hour', datetime) AS hour_start, origin_level1, count(*) AS searches,
    count(*) FILTER (number_of_results = 0) AS zero_results,
    count(*) FILTER (with_clicks = 't') AS flagged_clicked,
    avg(response_time_ms) FILTER (response_time_ms >= 0) AS mean_response_ms,
    max(response_time_ms) FILTER (response_time_ms >= 0) AS max_response_ms
FROM {{valid_searches}}
GROUP BY ALL
