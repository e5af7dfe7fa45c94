WITH stock AS @earlier_stock_loads, scans AS @earlier_shipping_loads,
before (model, layer, day, rows_before) AS (
    SELECT 'bronze_stock', 'bronze', @stock_day,
        count(DISTINCT (warehouse_id, sku_id, stock_snapshot_date)) FROM stock
    UNION ALL SELECT 'bronze_shipping', 'bronze', @shipping_day,
        count(DISTINCT (shipment_id, order_id)) FROM scans
    UNION ALL SELECT 'silver_stock', 'silver', @stock_day, count(*)
        FROM (WITH stock_feed AS (FROM stock) FROM @silver_stock)
    UNION ALL SELECT 'silver_shipping', 'silver', @shipping_day, count(*)
        FROM (WITH shipping_feed AS (FROM scans) FROM @silver_shipping)
    UNION ALL SELECT 'low_stock_alerts', 'gold', @stock_day, count(*) FROM @alerts_of_day_before
    UNION ALL SELECT 'ndd_success_rates', 'gold', @shipping_day, count(*) FROM @rates_of_day_before
), after (model, written_on) AS (
    SELECT 'bronze_stock', written_on FROM @bronze_stock_incremental
    UNION ALL SELECT 'bronze_shipping', written_on FROM @bronze_shipping_incremental
    UNION ALL SELECT 'silver_stock', written_on FROM @silver_stock_incremental
    UNION ALL SELECT 'silver_shipping', written_on FROM @silver_shipping_incremental
    UNION ALL SELECT 'low_stock_alerts', written_on FROM @low_stock_alerts_incremental
    UNION ALL SELECT 'ndd_success_rates', written_on FROM @ndd_success_rates_incremental
)
SELECT model, layer, rows_before, count(*) FILTER (written_on = day) AS rows_written,
    count(written_on) AS rows_after
FROM before LEFT JOIN after USING (model)
GROUP BY ALL
