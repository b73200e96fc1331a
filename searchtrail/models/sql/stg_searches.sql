SELECT
    *,
    CASE
        WHEN search_custom_data IS NULL THEN NULL
        WHEN NOT json_valid(search_custom_data) THEN ''
        WHEN json_type(search_custom_data, '$.c_ipaddress') = 'VARCHAR'
            THEN json_extract_string(search_custom_data, '$.c_ipaddress')
        ELSE ''
    END AS c_ipaddress,
    CASE
        WHEN custom_datas IS NULL THEN NULL
        WHEN NOT json_valid(custom_datas) THEN ''
        WHEN json_type(custom_datas, '$.c_product') = 'VARCHAR'
            THEN json_extract_string(custom_datas, '$.c_product')
        ELSE ''
    END AS c_product_json
FROM searches
WHERE id IS NOT NULL AND datetime IS NOT NULL
