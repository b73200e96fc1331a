WITH moments AS (
    SELECT user_id, datetime, min(username) AS username, min(country) AS country
    FROM {{valid_searches}} WHERE user_id IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT
        user_id, datetime AS valid_from,
        last_value(username IGNORE NULLS) OVER in_time AS username,
        last_value(country IGNORE NULLS) OVER in_time AS country
    FROM moments WINDOW in_time AS (PARTITION BY user_id ORDER BY datetime)
), changes AS (
    SELECT * FROM filled WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
    QUALIFY row_number() OVER in_time = 1
        OR username IS DISTINCT FROM lag(username) OVER in_time
        OR country IS DISTINCT FROM lag(country) OVER in_time
), versions AS (
    SELECT
        user_id, row_number() OVER in_time AS version, username, country, valid_from,
        lead(valid_from) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from)
)
SELECT v.*, count(DISTINCT s.id) AS searches
FROM versions v JOIN {{valid_searches}} s
    ON s.user_id = v.user_id AND s.datetime >= valid_from AND coalesce(s.datetime < valid_to, true)
GROUP BY ALL
