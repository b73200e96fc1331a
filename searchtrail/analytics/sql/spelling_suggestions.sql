WITH words AS (
    SELECT
        word,
        count(DISTINCT id) FILTER (number_of_results > 0) AS support,
        count(DISTINCT id) FILTER (number_of_results = 0) AS failures
    FROM {{word_uses}}
    JOIN searches ON id = search_id
    GROUP BY ALL
),
cuts AS (
    SELECT *, substr(word, 1, cut - 1) || substr(word, cut + 1) AS shortened
    FROM (SELECT *, unnest(generate_series(1, length(word))) AS cut FROM words)
),
near (word, other) AS (
    SELECT a.word, b.word FROM cuts a JOIN cuts b USING (cut, shortened)
    UNION SELECT word, shortened FROM cuts
    UNION SELECT shortened, word FROM cuts
)
SELECT bad.word, bad.failures, good.word AS suggestion, good.support AS suggestion_support
FROM words bad
JOIN near ON near.word = bad.word
JOIN words good ON good.word = near.other
WHERE bad.support = 0 AND bad.failures > 0 AND good.support > 0
QUALIFY row_number() OVER (PARTITION BY bad.word ORDER BY good.support DESC, good.word) = 1
