-- The audit columns of both feeds' rows.
SELECT 'warehouse_stock' AS feed, 'stock_feed' AS source_table, _ingestion_date, _ingested_at
FROM stock_feed
UNION ALL
SELECT 'shipping_events', 'shipping_feed', _ingestion_date, _ingested_at FROM shipping_feed
