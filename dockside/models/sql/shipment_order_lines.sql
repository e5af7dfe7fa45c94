SELECT shipment_id, order_id, warehouse_id, customer_id, sku_id, units_shipped, shipping_cost,
    ship_date, promised_delivery, actual_delivery, is_delivered, delivery_met_promise
FROM @cleaned_scans
WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY precedence = min(precedence) OVER (PARTITION BY shipment_id, order_id)
