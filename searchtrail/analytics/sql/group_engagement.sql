WITH members AS (
    SELECT group_name, search_id, user_id, clicked
    FROM search_groups
    JOIN {{marked_searches}} ON id = search_id
    WHERE group_name IS NOT NULL
),
favourites AS (
    SELECT group_name, keyword AS top_keyword
    FROM members
    JOIN search_keywords USING (search_id)
    WHERE keyword IS NOT NULL
    GROUP BY group_name, keyword
    QUALIFY row_number() OVER (
        PARTITION BY group_name ORDER BY count(DISTINCT search_id) DESC, keyword
    ) = 1
)
SELECT
    group_name,
    count(DISTINCT search_id) AS searches,
    count(DISTINCT search_id) FILTER (clicked) AS clicked_searches,
    count(DISTINCT nullif(user_id, '')) AS users,
    top_keyword
FROM members
LEFT JOIN favourites USING (group_name)
GROUP BY ALL
