WITH timed AS (
    SELECT
        document_url,
        (
            SELECT epoch_ms(min(e.datetime))
            FROM {{valid_events}} e
            WHERE e.visit_id = v.visit_id
                AND e.datetime > v.datetime AND e.datetime <= v.datetime + INTERVAL 30 MINUTE
        ) - epoch_ms(datetime) AS dwell
    FROM {{document_views}} v
)
SELECT
    document_url, count(*) AS views, count(dwell) AS timed_views,
    count(*) FILTER (dwell < 30000) AS short_views, median(dwell::DOUBLE) AS median_dwell_ms
FROM timed
GROUP BY ALL
