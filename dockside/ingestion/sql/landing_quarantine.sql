SELECT 'warehouse_stock' AS feed, folder_date, file_id, line,
    if(has_wrong_header, 'WRONG_HEADER', 'MALFORMED') AS reason
FROM @parsed_stock_lines
WHERE NOT is_header AND (has_wrong_header OR NOT is_well_formed)
UNION ALL
SELECT 'shipping_events', folder_date, file_id, line, 'MALFORMED'
FROM @parsed_shipping_lines
WHERE NOT is_well_formed
