WITH lags AS (
    SELECT 'warehouse_stock' AS feed, _ingestion_date - stock_snapshot_date AS lag_days
    FROM stock_feed
    UNION ALL
    SELECT 'shipping_events', _ingestion_date - make_timestamp(epoch_us(event_timestamp))::DATE
    FROM shipping_feed
)
SELECT DISTINCT feed, lag_days, count(*) OVER (PARTITION BY feed, lag_days) AS row_count,
    rank() OVER (PARTITION BY feed ORDER BY lag_days DESC) - 1 AS rows_later,
    cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS share_arrived
FROM lags WHERE lag_days IS NOT NULL
