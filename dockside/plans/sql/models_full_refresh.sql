SELECT 'bronze_stock' AS model, 'bronze' AS layer, count(*) AS row_count FROM stock_feed
UNION ALL SELECT 'bronze_shipping', 'bronze', count(*) FROM shipping_feed
UNION ALL SELECT 'silver_stock', 'silver', count(*) FROM @silver_stock
UNION ALL SELECT 'silver_shipping', 'silver', count(*) FROM @silver_shipping
UNION ALL SELECT 'low_stock_alerts', 'gold', count(*) FROM @low_stock_alerts
UNION ALL SELECT 'ndd_success_rates', 'gold', count(*) FROM @ndd_success_rates
