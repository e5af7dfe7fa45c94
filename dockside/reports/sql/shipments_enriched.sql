SELECT shipment_id, warehouse_id, sku_id, customer_id, carrier_id, s.region, ship_date,
    units_shipped, delivery_met_promise, warehouse_name, w.region AS warehouse_region,
    product_name, category, account_name, account_manager,
    units_shipped * unit_weight_kg AS weight_kg, s.region <> w.region AS is_cross_region
FROM @silver_shipping s
LEFT JOIN warehouse_master w USING (warehouse_id)
LEFT JOIN product_master USING (sku_id)
LEFT JOIN customer_accounts USING (customer_id)
