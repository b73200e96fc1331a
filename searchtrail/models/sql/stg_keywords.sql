SELECT search_id, keyword, datetime FROM search_keywords
