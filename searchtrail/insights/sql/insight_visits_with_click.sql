SELECT visit_id FROM search_clicks WHERE visit_id <> '' GROUP BY ALL
