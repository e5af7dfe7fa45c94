WITH files AS (
    SELECT 'warehouse_stock' AS feed, folder_date, file_id,
        [ifnull(x, '') FOR x IN fields] AS names, @stock_field_names AS expected
    FROM @parsed_stock_lines WHERE is_header
    UNION ALL
    SELECT 'shipping_events', folder_date, file_id,
        list_distinct(flatten(list(json_keys(object)))), @shipping_field_names
    FROM @parsed_shipping_lines WHERE is_well_formed GROUP BY folder_date, file_id
), compared AS (
    SELECT *, unnest(list_distinct(names || expected)) AS column_name FROM files
)
SELECT feed, folder_date, file_id, column_name, CASE
    WHEN NOT list_contains(expected, column_name) THEN 'ADDED'
    WHEN NOT list_contains(names, column_name) THEN 'MISSING'
    WHEN feed = 'warehouse_stock'
        AND list_position(names, column_name) <> list_position(expected, column_name) THEN 'MOVED'
END AS drift
FROM compared
WHERE drift IS NOT NULL
