WITH paced AS (
    SELECT
        visitor_id,
        count(*) OVER (
            PARTITION BY visitor_id ORDER BY epoch_ms(datetime)
            RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW
        ) AS in_minute,
        count(DISTINCT hour(datetime)) OVER (PARTITION BY visitor_id, datetime::DATE) AS hours
    FROM (SELECT DISTINCT visitor_id, id, datetime FROM {{valid_searches}})
    WHERE visitor_id <> ''
)
SELECT
    visitor_id, count(*) AS searches,
    max(in_minute) AS peak_per_minute, max(hours) AS peak_hours_per_day
FROM paced
GROUP BY ALL
HAVING peak_per_minute >= 20 OR peak_hours_per_day >= 20
