SELECT
    s.id AS search_id, s.datetime AS searched_at, c.click_id, c.datetime AS clicked_at,
    c.document_url, epoch_ms(c.datetime) - epoch_ms(s.datetime) AS delay_ms
FROM {{valid_searches}} s
LEFT JOIN {{valid_clicks}} c
    ON c.search_id = s.id AND c.datetime BETWEEN s.datetime AND s.datetime + INTERVAL 30 MINUTE
