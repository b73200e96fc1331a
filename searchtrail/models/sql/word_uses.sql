SELECT search_id, datetime, lower(trim(keyword, ' ')) AS word
FROM search_keywords
WHERE trim(keyword, ' ') <> ''
