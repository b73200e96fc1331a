WITH RECURSIVE steps AS (
    SELECT
        lag(document_url) OVER (
            PARTITION BY visit_id ORDER BY datetime, click_id, document_url
        ) AS origin,
        document_url
    FROM {{document_views}}
),
moves AS MATERIALIZED (FROM steps WHERE origin <> document_url),
documents AS MATERIALIZED (
    SELECT
        document_url,
        (SELECT count(*) FROM moves m WHERE m.document_url = d.document_url) AS moves_in,
        (SELECT count(*) FROM moves m WHERE m.origin = d.document_url) AS moves_out,
        count(*) OVER () AS n
    FROM (SELECT DISTINCT document_url FROM steps) d
),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM documents
    UNION ALL
    SELECT
        iteration + 1, document_url, moves_in, moves_out, n,
        0.15::DOUBLE / n
            + 0.85 * (coalesce(inflow, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT m.document_url, sum(score / moves_out) AS inflow
        FROM moves m
        JOIN scores s ON s.document_url = m.origin
        GROUP BY ALL
    ) USING (document_url)
    WHERE iteration < 20
)
SELECT document_url, moves_in, moves_out, score FROM scores WHERE iteration = 20
