SELECT date_trunc('month', stock_snapshot_date)::DATE AS month_start, s.warehouse_id, category,
    sum(ifnull(units, 0))::BIGINT AS units_shipped,
    sum(ifnull(units, 0) * unit_cost) AS cost_shipped,
    sum(total_inventory_value)::DOUBLE / count(DISTINCT stock_snapshot_date) AS avg_inventory_value,
    if(avg_inventory_value > 0, cost_shipped / avg_inventory_value, NULL) AS turns
FROM @judged_snapshots s
LEFT JOIN @daily_demand d
    ON d.warehouse_id = s.warehouse_id AND d.sku_id = s.sku_id AND ship_date = stock_snapshot_date
WHERE is_identified GROUP BY 1, 2, 3
