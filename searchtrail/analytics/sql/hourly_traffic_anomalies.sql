SELECT
    *,
    (searches - expected) / sqrt(expected + 1) AS score,
    abs(score) > 4 AND (searches > 2 * expected OR searches < expected / 2) AS is_anomaly
FROM (
    SELECT
        *,
        median(searches::DOUBLE) OVER (PARTITION BY isodow(hour_start), hour(hour_start)) AS expected
    FROM {{hourly_volume}}
)
