SELECT DISTINCT visit_id, datetime, click_id, document_url
FROM {{valid_clicks}}
WHERE visit_id <> '' AND document_url IS NOT NULL
