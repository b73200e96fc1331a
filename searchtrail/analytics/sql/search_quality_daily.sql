WITH taken AS (
    SELECT datetime::DATE AS search_date, query_pipeline, id, min(datetime) AS searched_at
    FROM {{valid_searches}}
    GROUP BY ALL
),
judged AS (
    SELECT
        search_date, s.query_pipeline, id,
        min(epoch_ms(c.datetime) - epoch_ms(searched_at)) AS delay,
        min(click_rank) FILTER (click_rank >= 1) AS best_rank
    FROM taken s
    LEFT JOIN search_clicks c ON c.search_id = id AND c.datetime >= searched_at
    GROUP BY ALL
)
SELECT
    search_date, query_pipeline, count(*) AS searches, count(delay) AS clicked_searches,
    avg(coalesce(1 / best_rank, 0)) AS mean_reciprocal_rank,
    median(delay::DOUBLE) AS median_first_click_ms
FROM judged
GROUP BY ALL
