SELECT warehouse_id, sku_id, stock_snapshot_date, units_on_hand,
    if(written_on = @stock_day, units_available, NULL) AS units_available,
    if(written_on = @stock_day, total_inventory_value, NULL) AS total_inventory_value
FROM @silver_stock_incremental
