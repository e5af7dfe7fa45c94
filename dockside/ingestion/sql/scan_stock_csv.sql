SELECT folder_date, fields[1] AS warehouse_id, fields[2] AS sku_id, fields[3] AS product_name,
    fields[4] AS category, fields[5] AS supplier_id,
    try_cast(fields[6] AS BIGINT) AS units_on_hand,
    try_cast(fields[7] AS BIGINT) AS units_reserved,
    try_cast(fields[8] AS BIGINT) AS units_on_order,
    try_cast(fields[9] AS BIGINT) AS reorder_point,
    try_cast(fields[10] AS BIGINT) AS reorder_quantity,
    try_cast(fields[11] AS DECIMAL(12, 4)) AS unit_cost,
    try_cast(fields[12] AS DECIMAL(12, 4)) AS unit_price,
    fields[13] AS warehouse_zone,
    try_cast(fields[14] || '+00' AS TIMESTAMPTZ) AS last_counted_at,
    try_cast(fields[15] AS DATE) AS stock_snapshot_date
FROM @parsed_stock_lines
WHERE is_well_formed AND NOT is_header AND NOT has_wrong_header
