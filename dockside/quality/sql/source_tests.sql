WITH counts AS (
    SELECT 'stock_feed' AS source_table,
        unnest(['warehouse_id', 'sku_id', 'stock_snapshot_date']) AS column_name,
        count(*) AS total_rows,
        count(*) - unnest([count(warehouse_id), count(sku_id), count(stock_snapshot_date)])
            AS failures
    FROM stock_feed
    UNION ALL
    SELECT 'shipping_feed', unnest(['shipment_id', 'order_id', 'event_timestamp']), count(*),
        count(*) - unnest([count(shipment_id), count(order_id), count(event_timestamp)])
    FROM shipping_feed
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM counts
