WITH RECURSIVE members AS (
    SELECT DISTINCT search_id, word FROM {{word_uses}} WHERE search_id IS NOT NULL
),
counted AS (
    SELECT
        *, (SELECT count(DISTINCT search_id) FROM members) AS n,
        count(*) OVER (PARTITION BY word) AS support
    FROM members
),
frequent AS (FROM counted WHERE support >= 3 AND support * 2000 >= n),
subsets (search_id, words, n, chance) AS (
    SELECT search_id, [word], n, support / n FROM frequent
    UNION ALL
    SELECT search_id, list_append(words, word), f.n, chance * support / f.n
    FROM subsets
    JOIN frequent f USING (search_id)
    WHERE word > words[-1] AND len(words) < 4
)
SELECT
    words[1] AS word_1, words[2] AS word_2, words[3] AS word_3, words[4] AS word_4,
    count(*) AS support, count(*) / min(n) / min(chance) AS lift
FROM subsets
WHERE len(words) > 1
GROUP BY words
HAVING count(*) >= 3 AND count(*) * 2000 >= min(n)
