WITH judged AS (
    SELECT
        min(datetime)::DATE AS search_date,
        bool_or(coalesce(with_clicks = 't', false)) AS flagged,
        EXISTS (FROM search_clicks WHERE search_id = id AND click_id IS NOT NULL) AS logged
    FROM {{valid_searches}}
    GROUP BY id
)
SELECT
    search_date,
    count(*) FILTER (flagged AND logged) AS flagged_and_logged,
    count(*) FILTER (flagged AND NOT logged) AS flagged_only,
    count(*) FILTER (logged AND NOT flagged) AS logged_only,
    count(*) FILTER (NOT flagged AND NOT logged) AS neither,
    count(*) FILTER (flagged <> logged) / count(*) AS disagreement_rate
FROM judged
GROUP BY ALL
