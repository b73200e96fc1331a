WITH names AS (
    SELECT [
        'search_id', 'user_id', 'city', 'country', 'language', 'browser', 'device_category',
        'query_pipeline', 'keyword', 'group_name', 'click_id', 'document_title', 'click_cause',
        'visitor_id'
    ] AS names
),
cells AS (
    SELECT
        unnest((SELECT names FROM names)) AS column_name,
        unnest([
            search_id, user_id, city, country, language, browser, device_category,
            query_pipeline, keyword, group_name, click_id, document_title, click_cause,
            visitor_id
        ]) AS value
    FROM {{mart_search_activity}}
),
counted AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT unnest(names), NULL, 0 FROM names
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
    sum(if(value = '', n, 0))::BIGINT AS empty_rows,
    count(value) AS distinct_values,
    max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_rows
FROM counted
GROUP BY column_name
