SELECT ['shipment_id', 'order_id', 'warehouse_id', 'customer_id', 'sku_id', 'units_shipped',
    'carrier_id', 'service_level', 'promised_delivery', 'actual_delivery', 'ship_date',
    'shipment_status', 'region', 'shipping_cost', 'event_timestamp']
