WITH counted AS (
    SELECT
        CASE event_type
            WHEN 'search' THEN 'searches' WHEN 'click' THEN 'search_clicks' ELSE 'custom_events'
        END AS table_name,
        CASE
            WHEN event_id IS NULL THEN 'no_id'
            WHEN datetime IS NULL THEN 'no_datetime'
            WHEN visit_id IS NULL THEN 'no_visit'
            ELSE 'kept'
        END AS outcome,
        count(*) AS row_count
    FROM {{raw_events}}
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name) AS share FROM counted
