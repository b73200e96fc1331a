WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY event_type, event_details) AS state
    FROM {{mart_all_events}}
    WHERE visit_id <> ''
),
events AS MATERIALIZED (
    SELECT
        state, event_type, event_details,
        lead(state) OVER (PARTITION BY visit_id ORDER BY sequence_number) AS successor,
        event_type = 'custom_event' AND starts_with(event_details, 'caseCreation:') AS is_goal
    FROM numbered
),
chances (moves, state, chance) AS (
    SELECT DISTINCT 0, state, 1::DOUBLE FROM events WHERE is_goal
    UNION ALL
    SELECT
        (SELECT max(moves) FROM chances) + 1, e.state,
        avg(CASE WHEN is_goal THEN 1 ELSE coalesce(chance, 0) END)
    FROM events e
    LEFT JOIN chances c ON c.state = e.successor
    WHERE (SELECT max(moves) FROM chances) < 10
    GROUP BY e.state
)
SELECT event_type, event_details, count(*) AS events, coalesce(chance, 0) AS goal_probability
FROM events
LEFT JOIN (FROM chances WHERE moves = 10) USING (state)
GROUP BY ALL
