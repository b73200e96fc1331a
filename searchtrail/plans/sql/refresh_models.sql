WITH models (model, layer, row_count) AS (
    SELECT 'stg_searches', 'staging', count(*) FROM {{stg_searches}}
    UNION ALL
    SELECT 'stg_clicks', 'staging', count(*) FROM {{stg_clicks}}
    UNION ALL
    SELECT 'stg_custom_events', 'staging', count(*) FROM {{stg_custom_events}}
    UNION ALL
    SELECT 'stg_keywords', 'staging', count(*) FROM {{stg_keywords}}
    UNION ALL
    SELECT 'stg_groups', 'staging', count(*) FROM {{stg_groups}}
    UNION ALL
    SELECT 'int_search_sessions', 'intermediate', count(*) FROM {{int_search_sessions}}
    UNION ALL
    SELECT 'int_user_profiles', 'intermediate', count(*) FROM {{int_user_profiles}}
    UNION ALL
    SELECT 'int_all_events_union', 'intermediate', count(*) FROM {{int_all_events_union}}
    UNION ALL
    SELECT 'mart_all_events', 'marts', count(*) FROM {{mart_all_events}}
    UNION ALL
    SELECT 'mart_search_activity', 'marts', count(*) FROM {{mart_search_activity}}
    UNION ALL
    SELECT 'mart_user_engagement', 'marts', count(*) FROM {{mart_user_engagement}}
    UNION ALL
    SELECT 'mart_daily_traffic', 'marts', count(*) FROM {{mart_daily_traffic}}
    UNION ALL
    SELECT 'mart_keywords_summary', 'marts', count(*) FROM {{mart_keywords_summary}}
)
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS materialization, row_count
FROM models
