WITH stock AS (
    SELECT * EXCLUDE (_ingested_at, _source_name, _run_id) FROM stock_feed
), scans AS (
    SELECT * EXCLUDE (_ingested_at, _source_name, _run_id) FROM shipping_feed
), counts (feed, batch_date, total, versions, written_keys, cleaned_keys) AS (
    SELECT 'warehouse_stock', _ingestion_date, count(*), count(DISTINCT stock),
        count(DISTINCT (warehouse_id, sku_id, stock_snapshot_date)),
        count(DISTINCT (
            upper(trim(warehouse_id, ' ')), upper(trim(sku_id, ' ')), stock_snapshot_date
        ))
    FROM stock GROUP BY ALL
    UNION ALL
    SELECT 'shipping_events', _ingestion_date, count(*), count(DISTINCT scans),
        count(DISTINCT (shipment_id, order_id)),
        count(DISTINCT (upper(trim(shipment_id, ' ')), upper(trim(order_id, ' '))))
    FROM scans GROUP BY ALL
)
SELECT feed, batch_date, total AS rows_before, written_keys AS rows_after,
    total - versions AS exact_repeats, versions - written_keys AS superseded,
    written_keys - cleaned_keys AS respelled_keys
FROM counts
