-- Every scan in silver form, before one is chosen per shipment.
WITH synonyms (kind, term, codes) AS (
    -- The controlled service levels and statuses, with the carrier codes that also mean them.
    VALUES ('service', 'NDD', ['NEXT_DAY', 'NEXT DAY', '1D', 'NEXTDAY', 'OVERNIGHT']),
        ('service', '2D', ['TWO_DAY', 'TWO DAY', '2DAY']),
        ('service', 'STANDARD', ['STD', 'GROUND', 'ECONOMY']),
        ('status', 'DELIVERED', ['DEL', 'COMPLETE', 'COMPLETED']),
        ('status', 'IN_TRANSIT', ['INTRANSIT', 'IN TRANSIT', 'SHIPPED']),
        ('status', 'PENDING', ['PROCESSING', 'LABEL_CREATED']),
        ('status', 'EXCEPTION', ['FAILED', 'RETURNED', 'LOST'])
), terms AS (
    SELECT kind, term, unnest(codes) AS code FROM synonyms
), trimmed AS (
    SELECT upper(trim(COLUMNS('^[a-z]+_id$|^region$|^service_level$|^shipment_status$'), ' ')),
        units_shipped, shipping_cost, ship_date, promised_delivery, actual_delivery,
        event_timestamp, COLUMNS('^_'), precedence
    FROM @ordered_scans
)
SELECT shipment_id, order_id, warehouse_id, customer_id, sku_id, carrier_id, region,
    coalesce(service.term, service_level, 'UNKNOWN') AS service_level_normalized,
    coalesce(status.term, shipment_status, 'UNKNOWN') AS shipment_status_normalized,
    ifnull(units_shipped, 0) AS units_shipped,
    ifnull(shipping_cost, 0)::DECIMAL(12, 4) AS shipping_cost,
    ship_date, promised_delivery, actual_delivery, event_timestamp,
    (shipment_status_normalized = 'DELIVERED' AND actual_delivery <= promised_delivery) IS TRUE
        AS delivery_met_promise,
    shipment_status_normalized = 'DELIVERED' AND actual_delivery IS NOT NULL AS is_delivered,
    actual_delivery - promised_delivery AS days_late,
    _ingestion_date, _ingested_at, _source_name, _run_id,
    promised_delivery IS NULL AS dq_flag_missing_promised_delivery,
    ship_date IS NULL AS dq_flag_missing_ship_date,
    ifnull(units_shipped, 0) = 0 AS dq_flag_zero_units_shipped,
    precedence
FROM trimmed
LEFT JOIN terms service ON service.kind = 'service' AND service.code = service_level
LEFT JOIN terms status ON status.kind = 'status' AND status.code = shipment_status
