WITH weekly AS (
    SELECT date_trunc('week', datetime)::DATE AS week_start, word, count(DISTINCT search_id) AS n
    FROM {{word_uses}}
    WHERE search_id IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        this.week_start, this.word, this.n AS searches, coalesce(earlier.n, 0) AS previous_searches,
        this.n - coalesce(earlier.n, 0) AS growth
    FROM weekly this
    LEFT JOIN weekly earlier ON earlier.word = this.word AND earlier.week_start = this.week_start - 7
)
SELECT
    week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, word) AS place,
    word, searches, previous_searches, growth
FROM compared
WHERE growth > 0 AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY place <= 10
