SELECT *, CASE WHEN _ingestion_date < @shipping_day THEN 'KEPT'
    WHEN count(*) OVER same_key > 1 THEN 'UPDATED' ELSE 'INSERTED' END AS merge_action
FROM @shipping_batches
WINDOW same_key AS (PARTITION BY shipment_id, order_id)
QUALIFY _ingestion_date = max(_ingestion_date) OVER same_key
