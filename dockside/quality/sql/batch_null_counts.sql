WITH cells AS (
    SELECT 'warehouse_stock' AS feed, _ingestion_date AS batch_date,
        unnest(['warehouse_id', 'sku_id', 'units_on_hand', 'stock_snapshot_date']) AS column_name,
        unnest([warehouse_id, sku_id, units_on_hand::VARCHAR, stock_snapshot_date::VARCHAR]) AS cell
    FROM @stock_batches
    UNION ALL
    SELECT 'shipping_events', _ingestion_date,
        unnest(['shipment_id', 'order_id', 'warehouse_id', 'sku_id']),
        unnest([shipment_id, order_id, warehouse_id, sku_id])
    FROM @shipping_batches
)
SELECT feed, batch_date, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_count
FROM cells GROUP BY ALL
