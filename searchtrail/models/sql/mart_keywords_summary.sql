SELECT
    keyword, count(*) AS total_occurrences, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM search_keywords
GROUP BY ALL
