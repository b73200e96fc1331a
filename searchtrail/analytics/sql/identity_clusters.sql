WITH RECURSIVE uses AS (
    SELECT DISTINCT
        'user:' || nullif(user_id, '') AS login, 'visitor:' || nullif(visitor_id, '') AS device
    FROM {{raw_events}}
),
links (node, neighbour) AS (FROM uses UNION SELECT device, login FROM uses),
reach (node, origin) AS (
    SELECT node, node FROM links WHERE node IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (node) WHERE origin < neighbour
)
SELECT
    node, cluster_id,
    count(*) FILTER (node LIKE 'user:%') OVER members AS cluster_users,
    count(*) FILTER (node LIKE 'visitor:%') OVER members AS cluster_visitors
FROM (SELECT node, min(origin) AS cluster_id FROM reach GROUP BY ALL)
WINDOW members AS (PARTITION BY cluster_id)
