WITH paths AS (
    SELECT
        visit_id,
        ['(start)'] || list(
            if(event_type = 'custom_event', coalesce(event_details, event_type), event_type)
            ORDER BY sequence_number
        ) || ['(end)'] AS steps
    FROM {{mart_all_events}}
    WHERE visit_id <> ''
    GROUP BY visit_id
),
counted AS (
    SELECT
        steps[i] AS step_1, steps[i + 1] AS step_2, steps[i + 2] AS step_3,
        count(*) AS occurrences, count(DISTINCT visit_id) AS visits
    FROM (SELECT *, unnest(generate_series(1, len(steps) - 2)) AS i FROM paths)
    GROUP BY ALL
)
SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY step_1, step_2) AS probability
FROM counted
