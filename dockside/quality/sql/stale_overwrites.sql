WITH batches AS (
    SELECT 'warehouse_stock' AS feed, _ingestion_date AS batch_date, last_counted_at AS taken_at,
        [warehouse_id, sku_id, stock_snapshot_date::VARCHAR] AS merge_key
    FROM @stock_batches
    UNION ALL
    SELECT 'shipping_events', _ingestion_date, event_timestamp, [shipment_id, order_id]
    FROM @shipping_batches
), merges AS (
    SELECT *, row_number() OVER loads AS load_no, lag(taken_at) OVER loads AS replaced
    FROM batches WINDOW loads AS (PARTITION BY feed, merge_key ORDER BY batch_date)
)
SELECT feed, batch_date,
    count(*) FILTER (load_no = 1) AS inserted,
    count(*) FILTER (load_no > 1) AS updated,
    count(replaced) FILTER (taken_at IS NULL OR taken_at < replaced) AS set_back
FROM merges GROUP BY ALL
