SELECT
    visit_id, row_number() OVER visit AS sequence_number,
    datetime, event_type, event_id, event_details,
    coalesce(epoch_ms(datetime) - lag(epoch_ms(datetime)) OVER visit, 0) AS time_diff_ms
FROM {{valid_events}}
WHERE visit_id IS NOT NULL
WINDOW visit AS (
    PARTITION BY visit_id ORDER BY datetime, event_type, event_id, event_details NULLS LAST
)
