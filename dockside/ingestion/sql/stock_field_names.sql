SELECT ['warehouse_id', 'sku_id', 'product_name', 'category', 'supplier_id', 'units_on_hand',
    'units_reserved', 'units_on_order', 'reorder_point', 'reorder_quantity', 'unit_cost',
    'unit_price', 'warehouse_zone', 'last_counted_at', 'stock_snapshot_date']
