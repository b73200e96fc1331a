SELECT
    * EXCLUDE (custom_datas, click_custom_data),
    CASE
        WHEN custom_datas IS NULL THEN NULL
        WHEN NOT json_valid(custom_datas) THEN ''
        WHEN json_type(custom_datas, '$.c_author') = 'VARCHAR'
            THEN json_extract_string(custom_datas, '$.c_author')
        ELSE ''
    END AS c_author,
    CASE
        WHEN custom_datas IS NULL THEN NULL
        WHEN NOT json_valid(custom_datas) THEN ''
        WHEN json_type(custom_datas, '$.c_product') = 'VARCHAR'
            THEN json_extract_string(custom_datas, '$.c_product')
        ELSE ''
    END AS c_product,
    CASE
        WHEN custom_datas IS NULL THEN NULL
        WHEN NOT json_valid(custom_datas) THEN ''
        WHEN json_type(custom_datas, '$.c_jsuiversion') = 'VARCHAR'
            THEN json_extract_string(custom_datas, '$.c_jsuiversion')
        ELSE ''
    END AS c_jsuiversion,
    CASE
        WHEN custom_datas IS NULL THEN NULL
        WHEN NOT json_valid(custom_datas) THEN ''
        WHEN json_type(custom_datas, '$.c_customvalue') = 'VARCHAR'
            THEN json_extract_string(custom_datas, '$.c_customvalue')
        ELSE ''
    END AS c_customvalue
FROM search_clicks
WHERE click_id IS NOT NULL AND datetime IS NOT NULL
