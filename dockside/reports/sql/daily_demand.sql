SELECT warehouse_id, sku_id, ship_date, sum(units_shipped)::BIGINT AS units
FROM @shipment_order_lines
WHERE units_shipped > 0 AND warehouse_id || sku_id || ship_date IS NOT NULL GROUP BY ALL
