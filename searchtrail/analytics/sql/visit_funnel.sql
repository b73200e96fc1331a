WITH events AS (FROM {{valid_events}} WHERE visit_id <> ''),
entered AS (
    SELECT visit_id, min(datetime) AS entered_at FROM events WHERE event_type = 'search' GROUP BY ALL
),
clicked AS (
    SELECT visit_id, min(datetime) AS clicked_at
    FROM entered JOIN events USING (visit_id)
    WHERE event_type = 'click' AND datetime >= entered_at
    GROUP BY ALL
),
acted AS (
    SELECT visit_id, min(datetime) AS acted_at
    FROM clicked JOIN events USING (visit_id)
    WHERE event_type = 'custom_event' AND datetime >= clicked_at
    GROUP BY ALL
)
SELECT
    entered_at::DATE AS entry_date, count(*) AS visits_searched,
    count(clicked_at) AS visits_clicked, count(acted_at) AS visits_acted
FROM entered
LEFT JOIN clicked USING (visit_id)
LEFT JOIN acted USING (visit_id)
GROUP BY ALL
