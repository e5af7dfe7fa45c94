WITH records AS MATERIALIZED @landed_stock_history, events AS MATERIALIZED @landed_shipping_history,
stock_feed AS (FROM records), shipping_feed AS (FROM events)
SELECT 'warehouse_stock' AS feed, warehouse_id, sku_id, stock_snapshot_date, NULL AS shipment_id,
    version_no AS entry_no, units_on_hand, units_reserved, units_on_order,
    NULL AS shipment_status_normalized, NULL AS scans, known_from AS valid_from,
    known_until AS valid_until
FROM @stock_correction_history
UNION ALL
SELECT 'shipping_events', NULL, NULL, NULL, shipment_id, spell_no, NULL, NULL, NULL,
    shipment_status_normalized, scans, started_at, ended_at
FROM @shipment_status_history
