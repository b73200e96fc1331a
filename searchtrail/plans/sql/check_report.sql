WITH checked_values (model, column_name, value) AS (
    SELECT 'stg_searches', 'id', id FROM {{valid_searches}}
    UNION ALL SELECT 'stg_clicks', 'click_id', click_id FROM {{valid_clicks}}
    UNION ALL SELECT 'stg_clicks', 'search_id', search_id FROM {{valid_clicks}}
    UNION ALL SELECT 'stg_keywords', 'search_id', search_id FROM search_keywords
    UNION ALL SELECT 'stg_keywords', 'keyword', keyword FROM search_keywords
    UNION ALL
    SELECT 'stg_custom_events', 'custom_event_id', custom_event_id FROM {{stg_custom_events}}
    UNION ALL SELECT 'mart_keywords_summary', 'keyword', keyword FROM {{mart_keywords_summary}}
    UNION ALL SELECT 'mart_user_engagement', 'user_id', user_id FROM {{mart_user_engagement}}
    UNION ALL SELECT 'mart_search_activity', 'search_id', search_id FROM {{mart_search_activity}}
    UNION ALL SELECT 'mart_search_activity', 'user_id', user_id FROM {{mart_search_activity}}
    UNION ALL SELECT 'mart_all_events', 'visit_id', visit_id FROM {{mart_all_events}}
    UNION ALL SELECT 'mart_all_events', 'event_id', event_id FROM {{mart_all_events}}
    UNION ALL SELECT 'mart_all_events', 'event_type', event_type FROM {{mart_all_events}}
    UNION ALL SELECT 'mart_daily_traffic', 'date', date::VARCHAR FROM {{mart_daily_traffic}}
),
counted AS (SELECT model, column_name, value, count(*) AS n FROM checked_values GROUP BY ALL),
declared (model, column_name, check_name) AS (
    VALUES
        ('stg_searches', 'id', 'not_null'),
        ('stg_clicks', 'click_id', 'not_null'),
        ('stg_clicks', 'click_id', 'unique'),
        ('stg_clicks', 'search_id', 'not_null'),
        ('stg_keywords', 'search_id', 'not_null'),
        ('stg_keywords', 'keyword', 'not_null'),
        ('stg_custom_events', 'custom_event_id', 'not_null'),
        ('stg_custom_events', 'custom_event_id', 'unique'),
        ('mart_keywords_summary', 'keyword', 'not_null'),
        ('mart_user_engagement', 'user_id', 'not_null'),
        ('mart_user_engagement', 'user_id', 'unique'),
        ('mart_search_activity', 'search_id', 'not_null'),
        ('mart_search_activity', 'user_id', 'not_null'),
        ('mart_all_events', 'visit_id', 'not_null'),
        ('mart_all_events', 'event_id', 'not_null'),
        ('mart_all_events', 'event_type', 'accepted_values'),
        ('mart_daily_traffic', 'date', 'not_null')
),
results AS (
    SELECT
        model, column_name, check_name,
        sum(CASE
            WHEN check_name = 'not_null' AND value IS NULL THEN coalesce(n, 0)
            WHEN check_name = 'unique' AND value IS NOT NULL AND n > 1 THEN 1
            WHEN check_name = 'accepted_values'
                AND value NOT IN ('search', 'click', 'custom_event') THEN 1
            ELSE 0
        END)::BIGINT AS failures
    FROM declared
    LEFT JOIN counted USING (model, column_name)
    GROUP BY model, column_name, check_name
)
SELECT *, failures = 0 AS passed FROM results
