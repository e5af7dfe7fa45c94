SELECT warehouse_id, sku_id, stock_snapshot_date AS alert_date, product_name, category,
    supplier_id, warehouse_zone, region, units_on_hand, units_reserved, units_available,
    units_on_order, reorder_point, reorder_quantity, unit_cost, unit_price, total_inventory_value,
    alert_tier, suggested_reorder_qty, stock_coverage_ratio, revenue_at_risk, COLUMNS('^dq_flag_')
FROM @judged_snapshots
LEFT JOIN warehouse_master USING (warehouse_id)
WHERE alert_tier <> 'OK' OR greatest(*COLUMNS('^dq_flag_'))
