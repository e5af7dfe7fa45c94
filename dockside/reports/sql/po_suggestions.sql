SELECT alert_date, warehouse_id, sku_id, product_name, supplier_id, units_available,
    suggested_reorder_qty, revenue_at_risk,
    (suggested_reorder_qty * unit_cost)::DECIMAL(33, 4) AS order_cost,
    row_number() OVER (PARTITION BY alert_date ORDER BY revenue_at_risk DESC, warehouse_id, sku_id)
        AS priority
FROM @low_stock_alerts
WHERE alert_tier = 'CRITICAL' AND warehouse_id IS NOT NULL AND sku_id IS NOT NULL
