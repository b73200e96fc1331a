SELECT
    from_query, to_query, count(*) AS reformulations, count(DISTINCT visit_id) AS visits,
    count(*) FILTER (is_rescue) AS rescued
FROM {{query_rewrites}}
GROUP BY ALL
