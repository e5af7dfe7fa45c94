-- Raw scans; of two for one key, the one with the lower precedence is trusted.
SELECT *, row_number() OVER (
    ORDER BY event_timestamp DESC, _ingested_at DESC, shipment_id DESC, order_id DESC,
        warehouse_id DESC, customer_id DESC, sku_id DESC, units_shipped DESC, carrier_id DESC,
        service_level DESC, promised_delivery DESC, actual_delivery DESC, ship_date DESC,
        shipment_status DESC, region DESC, shipping_cost DESC, _ingestion_date DESC,
        _source_name DESC, _run_id DESC
) AS precedence
FROM shipping_feed
