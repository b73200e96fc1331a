WITH attributed AS (
    SELECT
        *,
        (
            SELECT max({'datetime': s.datetime, 'id': s.id})
            FROM {{valid_searches}} s
            WHERE s.visit_id = e.visit_id AND s.visit_id <> '' AND s.datetime <= e.datetime
        ) AS latest
    FROM custom_events e
    WHERE custom_event_id IS NOT NULL AND datetime IS NOT NULL
)
SELECT
    custom_event_id, datetime, event_type, latest.id AS search_id,
    epoch_ms(datetime) - epoch_ms(latest.datetime) AS lag_ms, latest.id = last_search_id AS agrees
FROM attributed
