SELECT order_id, count(*) AS shipments, count(DISTINCT warehouse_id) AS warehouse_count,
    sum(units_shipped)::BIGINT AS units_shipped,
    sum(shipping_cost)::DECIMAL(22, 4) AS shipping_cost, min(ship_date) AS first_ship_date,
    if(bool_and(is_delivered), max(actual_delivery), NULL) AS completed_on,
    CASE WHEN NOT bool_and(is_delivered) THEN 'INCOMPLETE'
        WHEN bool_and(delivery_met_promise) THEN 'ON_TIME'
        WHEN bool_or(actual_delivery > promised_delivery) THEN 'LATE'
        ELSE 'NO_PROMISE' END AS outcome
FROM @shipment_order_lines GROUP BY order_id
