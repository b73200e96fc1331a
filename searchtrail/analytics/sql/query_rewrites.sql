WITH taken AS (
    SELECT DISTINCT visit_id, datetime, id, query, clicked
    FROM {{marked_searches}}
    WHERE query IS NOT NULL AND visit_id <> ''
)
SELECT
    visit_id, lag(query) OVER visit AS from_query, query AS to_query,
    clicked AND NOT lag(clicked) OVER visit AS is_rescue
FROM taken
WINDOW visit AS (PARTITION BY visit_id ORDER BY datetime, id, query)
QUALIFY from_query <> to_query AND datetime <= lag(datetime) OVER visit + INTERVAL 5 MINUTE
