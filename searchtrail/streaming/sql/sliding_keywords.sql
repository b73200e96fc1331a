WITH uses AS (SELECT word, datetime, unnest([0, 6, 12, 18]) AS hours FROM {{word_uses}}),
counted AS (
    SELECT
        time_bucket(INTERVAL 6 HOUR, datetime) - to_hours(hours) AS window_start,
        word, count(*) AS occurrences
    FROM uses
    WHERE datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word) AS place,
    word, occurrences
FROM counted
QUALIFY place <= 10
