SELECT
    visit_id, row_number() OVER visit AS sequence_number,
    datetime, event_type, event_id, event_details,
    CASE
        WHEN lag(datetime) OVER visit IS NULL THEN 0
        ELSE epoch_ms(datetime) - epoch_ms(lag(datetime) OVER visit)
    END AS time_diff_ms
FROM {{raw_events}}
WHERE visit_id IS NOT NULL
WINDOW visit AS (
    PARTITION BY visit_id
    ORDER BY datetime NULLS LAST, event_type, event_id NULLS LAST, event_details NULLS LAST
)
