WITH rates AS (
    SELECT
        split_test_run_name AS run_name, min(split_test_run_version) AS version,
        count(DISTINCT id) FILTER (clicked) / count(DISTINCT id) AS rate
    FROM {{marked_searches}}
    WHERE split_test_run_name <> '' AND split_test_run_version <> '' AND visitor_id <> ''
    GROUP BY run_name, visitor_id
    HAVING count(DISTINCT split_test_run_version) = 1
),
versions AS (
    SELECT
        run_name, version, count(*) AS visitors, avg(rate) AS mean_rate,
        stddev_samp(rate) / sqrt(count(*)) AS std_error
    FROM rates
    GROUP BY ALL
),
controls AS (FROM versions QUALIFY version = min(version) OVER (PARTITION BY run_name))
SELECT
    v.*,
    (v.mean_rate - c.mean_rate) / nullif(sqrt(v.std_error ** 2 + c.std_error ** 2), 0) AS t_score
FROM versions v
LEFT JOIN controls c ON c.run_name = v.run_name AND c.version <> v.version
