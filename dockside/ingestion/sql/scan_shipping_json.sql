SELECT folder_date, fields[1] AS shipment_id, fields[2] AS order_id, fields[3] AS warehouse_id,
    fields[4] AS customer_id, fields[5] AS sku_id,
    try_cast(fields[6] AS BIGINT) AS units_shipped,
    fields[7] AS carrier_id, fields[8] AS service_level,
    try_cast(fields[9] AS DATE) AS promised_delivery,
    try_cast(fields[10] AS DATE) AS actual_delivery,
    try_cast(fields[11] AS DATE) AS ship_date,
    fields[12] AS shipment_status, fields[13] AS region,
    try_cast(fields[14] AS DECIMAL(12, 4)) AS shipping_cost,
    try_cast(fields[15] || '+00' AS TIMESTAMPTZ) AS event_timestamp
FROM @parsed_shipping_lines
WHERE is_well_formed
