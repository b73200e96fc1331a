SELECT * FROM search_clicks WHERE click_id IS NOT NULL AND datetime IS NOT NULL
