WITH gaps AS (
    SELECT
        *,
        datetime > lag(datetime) OVER (PARTITION BY visitor_id ORDER BY datetime)
            + INTERVAL 30 MINUTE AS after_pause
    FROM {{valid_events}}
    WHERE visitor_id <> ''
),
cut AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY visitor_id ORDER BY datetime) AS n
    FROM gaps
)
SELECT
    visitor_id, min(datetime) AS started_at, max(datetime) AS ended_at,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'custom_event') AS custom_events
FROM cut
GROUP BY visitor_id, n
