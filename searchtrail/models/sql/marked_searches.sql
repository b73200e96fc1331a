SELECT
    *,
    nullif(lower(trim(query_expression, ' ')), '') AS query,
    EXISTS (FROM search_clicks WHERE search_id = id) AS clicked
FROM {{valid_searches}}
