SELECT *, CASE WHEN _ingestion_date < @stock_day THEN 'KEPT'
    WHEN count(*) OVER same_key > 1 THEN 'UPDATED' ELSE 'INSERTED' END AS merge_action
FROM @stock_batches
WINDOW same_key AS (PARTITION BY warehouse_id, sku_id, stock_snapshot_date)
QUALIFY _ingestion_date = max(_ingestion_date) OVER same_key
