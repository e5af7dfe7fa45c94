-- Each load date's scans, reduced to one per key as written.
SELECT * FROM shipping_feed
QUALIFY 1 = row_number() OVER (
    PARTITION BY _ingestion_date, shipment_id, order_id
    ORDER BY event_timestamp DESC, warehouse_id DESC, customer_id DESC, sku_id DESC,
        units_shipped DESC, carrier_id DESC, service_level DESC, promised_delivery DESC,
        actual_delivery DESC, ship_date DESC, shipment_status DESC, region DESC,
        shipping_cost DESC, _ingested_at DESC, _source_name DESC, _run_id DESC
)
