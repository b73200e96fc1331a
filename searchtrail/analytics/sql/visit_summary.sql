SELECT
    visit_id, min(datetime) AS started_at, max(datetime) AS ended_at,
    count(*) FILTER (event_type = 'search') AS searches,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'custom_event') AS custom_events,
    max(time_diff_ms) AS longest_gap_ms,
    (sum(time_diff_ms) FILTER (time_diff_ms <= 1800000))::BIGINT AS active_ms,
    first(event_details ORDER BY sequence_number)
        FILTER (event_type = 'search' AND event_details <> '') AS first_query,
    last(event_type ORDER BY sequence_number) AS exit_type
FROM {{mart_all_events}}
WHERE visit_id <> ''
GROUP BY visit_id
