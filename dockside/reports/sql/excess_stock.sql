SELECT warehouse_id, sku_id, stock_snapshot_date, cover.units_available, cover.units_on_order,
    days_of_cover, days_of_cover IS NULL AS is_idle,
    cover.units_available - greatest((60 * units_shipped_28d + 27) // 28, reorder_point)
        AS excess_units,
    (excess_units * unit_cost)::DECIMAL(33, 4) AS excess_value
FROM @days_of_cover cover
JOIN @silver_stock USING (warehouse_id, sku_id, stock_snapshot_date)
WHERE excess_units > 0
