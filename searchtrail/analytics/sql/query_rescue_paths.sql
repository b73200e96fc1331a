WITH RECURSIVE queries AS (
    SELECT query, bool_or(clicked) AS successful
    FROM {{marked_searches}}
    WHERE query IS NOT NULL AND visit_id <> ''
    GROUP BY ALL
),
links AS (SELECT DISTINCT from_query, to_query FROM {{query_rewrites}}),
reached (query, hops, target_query) USING KEY (query) AS (
    SELECT query, 0::BIGINT, query FROM queries WHERE successful
    UNION ALL
    SELECT from_query, min(hops) + 1, min(target_query)
    FROM reached
    JOIN links ON to_query = query
    WHERE from_query NOT IN (SELECT query FROM recurring.reached)
    GROUP BY from_query
)
SELECT query, hops, target_query FROM queries LEFT JOIN reached USING (query) WHERE NOT successful
