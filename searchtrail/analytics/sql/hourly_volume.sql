WITH taken AS (SELECT id, date_trunc('hour', datetime) AS hour_start FROM {{valid_searches}}),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM taken
)
SELECT hour_start, count(DISTINCT id) AS searches
FROM hours
LEFT JOIN taken USING (hour_start)
GROUP BY ALL
